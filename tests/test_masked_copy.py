"""The masked copy of all tables, checked with the standard library's HMAC and the service model."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
from collections import Counter

import pytest

from gazette import jobs
from gazette.plans.masking import NAMED, masked_log
from gazette.session import new_work_dir
from gazette.sources import tables as tb
from tests import service_model as model
from tests.conftest import TABLES_KEY
from tests.test_article_history import Case, rows

# Made up for the test.
MASK, SIGN = b"mask " * 20, "clé de test".encode()


def alias(name):
    return None if name is None else hmac.new(MASK, name.encode(), hashlib.sha256).hexdigest()[:32]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_masked_copy(spark, data_root, scale):
    case, out = Case(spark, f"{data_root}/{scale}"), new_work_dir(spark, "masked-test")
    copied = [r.asDict() for r in jobs.masked_copy(spark, case.tables, MASK, SIGN, out).collect()]
    for name, column in NAMED.items():
        given, written = tb.read_table(spark, case.tables, name), spark.read.parquet(f"{out}/{name}")
        assert written.schema == given.schema
        masked = [{**r.asDict(), column: alias(r[column])} | ({"password_hash": None} if name == "accounts" else {}) for r in given.collect()]
        assert rows(written) == Counter(tuple(r.values()) for r in masked)
    assert rows(spark.read.parquet(f"{out}/id_counters")) == rows(tb.read_id_counters(spark, case.tables))

    given = {r["seq"]: r for r in case.raw}
    assert len(copied) == len(given)
    b64 = lambda data: base64.urlsafe_b64encode(data).rstrip(b"=").decode()
    for r in copied:
        was = model.audit(given[r["seq"]]["auth_header"], r["ts"], TABLES_KEY.encode())
        header = {"anonymous": None, "invalid": "Bearer x"}.get(was["auth_state"])
        if was["auth_state"] == "valid":
            claims = {"utilisateur": alias(was["username"]), "role": was["role"], "exp": was["exp"]}
            text = ".".join(b64(json.dumps(part, separators=(",", ":"), ensure_ascii=False).encode()) for part in ({"alg": "HS256", "typ": "JWT"}, claims))
            header = f"Bearer {text}.{b64(hmac.new(SIGN, text.encode(), hashlib.sha256).digest())}"
        assert r == {**given[r["seq"]], "auth_header": header}

    articles, reactions = ([r.asDict() for r in spark.read.parquet(f"{out}/{name}").collect()] for name in ("articles", "reactions"))
    after = model.replay(copied, articles, reactions, case.high_water, SIGN)
    assert after.outcomes == case.service.outcomes


def test_keys_stay_out_of_plans(spark, data_root):
    log = masked_log(tb.read_raw_requests(spark, f"{data_root}/odd"), TABLES_KEY.encode(), MASK, SIGN)
    plan = log._jdf.queryExecution().toString()
    assert not any(secret in plan for secret in (TABLES_KEY, "mask mask", "clé de test"))
