"""Running aggregates, dense ranks and suffix minima against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gazette.operators.ordered import SeqBuckets, dense_rank_by, keyed_prefix, suffix_min_by_seq


def rows_with_hot_key(n=600, seed=9):
    # One key holds about a third of the rows; keys include NULLs of each type.
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 50 * n), n)
    out = []
    for s in seqs:
        hot = rng.random() < 0.35
        name = "hot" if hot else rng.choice(["a", "b", "c", None])
        num = 7 if hot else rng.choice([1, 2, None])
        flag = rng.choice([True, False, None])
        value = rng.choice([1, 2, -1, None])
        label = rng.choice(["x", "y", None])
        out.append((s, name, num, flag, value, label))
    return out


SCHEMA = "seq BIGINT, name STRING, num BIGINT, flag BOOLEAN, value INT, label STRING"


def expected(rows, key_idx, inclusive):
    by_key = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_key.setdefault(tuple(r[i] for i in key_idx), []).append(r)
    want = {}
    for group in by_key.values():
        total, last = 0, None
        for r in group:
            if inclusive:
                total += r[4] or 0
                last = r[5] if r[5] is not None else last
                want[r[0]] = (total, last)
            else:
                want[r[0]] = (total, last)
                total += r[4] or 0
                last = r[5] if r[5] is not None else last
    return want


@pytest.mark.parametrize("keys", [["name"], ["num", "flag"], ["name", "num", "flag"], []])
@pytest.mark.parametrize("inclusive", [True, False])
def test_keyed_prefix_matches_python(spark, keys, inclusive):
    rows = rows_with_hot_key()
    df = spark.createDataFrame(rows, SCHEMA)
    buckets = SeqBuckets.of(df, "seq", rows_per_bucket=25)
    got = keyed_prefix(df, keys, "seq", buckets, sums={"run": F.col("value")},
                       lasts={"last_label": F.col("label")}, inclusive=inclusive)
    idx = {"name": 1, "num": 2, "flag": 3}
    want = expected(rows, [idx[k] for k in keys], inclusive)
    result = {r["seq"]: (r["run"], r["last_label"]) for r in got.collect()}
    assert got.columns == df.columns + ["run", "last_label"]
    assert result == want


def test_dense_rank_and_suffix_min(spark):
    rows = rows_with_hot_key(400, seed=4)
    df = spark.createDataFrame(rows, SCHEMA)
    buckets = SeqBuckets.of(df, "seq", rows_per_bucket=17)
    ranks = {r["seq"]: r["rk"] for r in dense_rank_by(df, "seq", "rk", buckets).collect()}
    assert ranks == {s: i + 1 for i, s in enumerate(sorted(r[0] for r in rows))}
    mins = {r["seq"]: r["later_min"] for r in suffix_min_by_seq(df, "seq", "value", "later_min", buckets).collect()}
    ordered = sorted(rows)
    for i, r in enumerate(ordered):
        later = [x[4] for x in ordered[i + 1:] if x[4] is not None]
        assert mins[r[0]] == (min(later) if later else None)


@pytest.mark.parametrize("far", [[10 ** 15], [-10 ** 15], []])
def test_buckets_hold_equal_shares_of_uneven_values(spark, far):
    values = list(range(500)) + list(range(10_000, 1_000_000, 2_000)) + far
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "seq long")
    buckets = SeqBuckets.of(df, "seq", rows_per_bucket=100)
    found = df.select("seq", buckets.bucket("seq").alias("b")).collect()
    assert [r["b"] for r in found if r["seq"] is None] == [None]
    ordered = [r["b"] for r in sorted((r for r in found if r["seq"] is not None), key=lambda r: r["seq"])]
    assert ordered == sorted(ordered)
    assert max(ordered.count(b) for b in set(ordered)) <= 200


def test_suffix_min_takes_no_frame_that_is_computed_anew_for_each_row(spark):
    df = spark.createDataFrame(rows_with_hot_key(50), SCHEMA)
    plan = suffix_min_by_seq(df, "seq", "value", "later_min")._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
