"""Jobs over the texts, votes and people of the log, checked against the sequential service model."""

from __future__ import annotations

import base64
import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest

from gazette import jobs
from gazette.plans.close import closed_folder
from gazette.plans.erasure import PEOPLE
from gazette.session import new_work_dir
from gazette.sources import tables as tb
from tests import service_model as model
from tests.conftest import TABLES_KEY

KEY = TABLES_KEY.encode()


class Case:
    """One folder of tables, its decoded log in order, and the model's outcomes."""

    def __init__(self, spark, tables):
        self.tables, t = tables, tb.load_tables(spark, tables)
        self.articles, self.reactions, self.raw = ([r.asDict() for r in df.collect()] for df in (t.articles, t.reactions, t.raw_requests))
        self.history = [r.asDict() for r in tb.read_vote_history(spark, tables).collect()]
        self.accounts = {r["username"]: r["role"] for r in t.accounts.collect()}
        self.high_water = t.high_water
        distinct = {r["seq"]: r for r in self.raw}
        self.log = [model.decode(distinct[s], KEY) for s in sorted(distinct)]
        self.service = self.run(self.log)
        self.outcome = {o["seq"]: o for o in self.service.outcomes}

    def run(self, log):
        service = model.Service(self.articles, self.reactions, self.high_water)
        for request in log:
            service.apply(request)
        return service

    def done(self, *outcomes):
        """(request, target id) of the requests that ended so."""
        return [(r, self.outcome[r["seq"]]["article_id"]) for r in self.log if self.outcome[r["seq"]]["outcome"] in outcomes]

    def votes(self):
        logged = [{"article_id": a, "username": r["username"], "vote": 1 if r["has_like"] else -1, "voted_at": r["ts"]} for r, a in self.done("voted")]
        return self.history + logged

    def published(self):
        return {a["article_id"]: a["published_at"] for a in self.articles} | {a: r["ts"].replace(microsecond=0) for r, a in self.done("created")}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    return Case(spark, f"{data_root}/{request.param}")


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def versions(case):
    """article_id -> [from_seq, to_seq, ended_by, text] of each text in turn."""
    texts = {a["article_id"]: [[None, None, None, a["content"]]] for a in case.articles}
    for r, a in case.done("created", "updated", "deleted"):
        how = case.outcome[r["seq"]]["outcome"]
        if how == "created":
            texts[a] = [[r["seq"], None, None, r["content"]]]
        elif how == "deleted":
            texts[a][-1][1:3] = r["seq"], "deleted"
        elif texts[a][-1][3] != r["content"]:
            texts[a][-1][1:3] = r["seq"], "updated"
            texts[a].append([r["seq"], None, None, r["content"]])
    return texts


def test_article_versions(spark, case):
    got = jobs.article_versions(spark, case.tables)
    assert rows(got) == Counter((a, i, *v) for a, texts in versions(case).items() for i, v in enumerate(texts, 1))
    middle = case.log[len(case.log) // 2]["seq"]
    then = got.where(f"(from_seq is null or from_seq <= {middle}) and (to_seq is null or to_seq > {middle})").select("article_id", "content")
    assert rows(then) == rows(jobs.articles_as_of(spark, case.tables, middle).select("article_id", "content"))


def test_votes_on_replaced_text(spark, case):
    rewritten = {a: texts[-1][0] for a, texts in versions(case).items() if len(texts) > 1 and texts[-1][2] != "deleted"}
    held = defaultdict(list)
    for r in case.reactions:
        held[r["article_id"], r["username"]].append([r["vote"], 0])
    for r, a in case.done("voted"):
        row, vote = held[a, r["username"]], [1 if r["has_like"] else -1, r["seq"]]
        row[:] = [vote] if len(row) == 1 else [*row, vote]
    want = {a: [seq, 0, 0, 0, 0] for a, seq in rewritten.items()}
    for (a, _), votes in held.items():
        for vote, seq in votes:
            if a in want and vote in (1, -1):
                side = 1 if vote == 1 else 2
                want[a][side] += 1
                want[a][side + 2] += seq < rewritten[a]
    assert want
    assert rows(jobs.votes_on_replaced_text(spark, case.tables)) == Counter((a, *v) for a, v in want.items())


def test_lost_submissions(spark, case):
    stored = {a["content"] for a in case.articles} | {r["content"] for r, _ in case.done("created", "updated")}
    want = Counter((r["seq"], r["ts"], r["method"], r["username"], case.outcome[r["seq"]]["outcome"], r["article_id"], r["content"])
                   for r in case.log if r["method"] in ("POST", "PUT") and r["content"] and r["content"] not in stored)
    assert want and rows(jobs.lost_submissions(spark, case.tables)) == want


def test_engagement_velocity(spark, case):
    end, born = max(r["ts"] for r in case.raw), case.published()
    want = {a: [at, 0, 0, 0, 0, 0, 0, end >= at + dt.timedelta(days=7)] for a, at in born.items()}
    for v in case.votes():
        if v["article_id"] in want and v["vote"] in (1, -1):
            after = v["voted_at"] - born[v["article_id"]]
            for i, hours in enumerate((1, 24, 168)):
                if dt.timedelta(0) <= after < dt.timedelta(hours=hours):
                    want[v["article_id"]][1 + 2 * i + (v["vote"] == -1)] += 1
    assert rows(jobs.engagement_velocity(spark, case.tables)) == Counter((a, *v) for a, v in want.items())


def test_vote_bursts(spark, case):
    first, groups = {}, defaultdict(list)
    for v in case.votes():
        hour = v["voted_at"].replace(minute=0, second=0, microsecond=0)
        first[v["username"]] = min(first.get(v["username"], hour), hour)
        groups[v["article_id"], hour].append(v)
    want = Counter()
    for (a, hour), votes in groups.items():
        new = [v for v in votes if first[v["username"]] == hour]
        if new:
            want[a, hour, len({v["username"] for v in new}), sum(v["vote"] == 1 for v in new), sum(v["vote"] == -1 for v in new), len(votes)] += 1
    assert rows(jobs.vote_bursts(spark, case.tables)) == want


def test_role_revocation_impact(spark, case):
    strict = [{**r, "role": case.accounts.get(r["username"])} if r["auth_state"] == "valid" else r for r in case.log]
    other = {o["seq"]: o["outcome"] for o in case.run(strict).outcomes}
    want = Counter((r["seq"], r["username"], r["role"], s["role"], case.outcome[r["seq"]]["outcome"], other[r["seq"]])
                   for r, s in zip(case.log, strict, strict=True) if case.outcome[r["seq"]]["outcome"] != other[r["seq"]])
    assert want and rows(jobs.role_revocation_impact(spark, case.tables)) == want


def test_nightly_close_commits_all_tables(spark, case):
    out = new_work_dir(spark, "close-test")
    # A run that stopped half way, made up for the test: some files and no marker.
    spark.range(3).write.parquet(f"{out}/attempt-stopped/articles")
    report = {r["table_name"]: tuple(r)[1:] for r in jobs.nightly_close(spark, case.tables, out).collect()}
    folder, given, final = closed_folder(spark, out), {a["article_id"]: a["content"] for a in case.articles}, case.service.articles
    changed = sum(a in given and given[a] != final[a]["content"] for a in final)
    assert report["articles"] == (len(given), len(final.keys() - given), changed, len(given.keys() - final), len(final))
    assert rows(spark.read.parquet(f"{folder}/articles")) == Counter((a["article_id"], a["published_at"], a["content"], a["author"]) for a in final.values())
    assert rows(spark.read.parquet(f"{folder}/reactions")) == case.service.reaction_rows()
    assert rows(spark.read.parquet(f"{folder}/id_counters")) == Counter([("article_id", case.service.high_water)])

    given_rows = Counter((r["article_id"], r["username"]) for r in case.reactions)
    votes = {(r["article_id"], r["username"]): r["vote"] for r in case.reactions}
    after = sum(case.service.reaction_rows().values())
    revoted = sum(given_rows[pair] == 1 and case.service.rows[pair] != [votes[pair]] for pair in votes)
    assert report["reactions"] == (len(case.reactions), after - len(case.reactions), revoted, 0, after)

    last = max((v["vote_id"] for v in case.history), default=0)
    logged = case.votes()[len(case.history):]
    want = Counter(tuple(v[c] for c in ("vote_id", "article_id", "username", "vote", "voted_at"))
                   for v in case.history + [{**v, "vote_id": last + i} for i, v in enumerate(logged, 1)])
    assert rows(spark.read.parquet(f"{folder}/vote_history")) == want
    assert report["vote_history"] == (len(case.history), len(logged), 0, 0, len(want))

    assert rows(spark.read.parquet(f"{folder}/quarantine").select("seq")) == rows(jobs.validate_request_log(spark, case.tables).select("seq"))
    for feed, keys in (("public", 4), ("publisher", 6), ("moderator", 8)):
        lines = spark.read.json(f"{folder}/feeds/{feed}")
        assert (lines.count(), len(lines.columns)) == (len(final), keys)
    assert {r["table_name"]: tuple(r)[1:] for r in jobs.nightly_close(spark, case.tables, out).collect()} == report
    assert closed_folder(spark, out) == folder


def named(header):
    """The name in a Bearer token's claims or Basic credentials, proven or not."""
    header = (header or "").strip()
    token = model.BEARER.search(header)
    parts = token.group(1).split(".") if token else []
    raw = model._b64url(parts[1]) if len(parts) > 1 else None
    claims = model._json_object(raw.decode("utf-8", "replace")) if raw is not None else None
    if claims and isinstance(claims.get("utilisateur"), str):
        return claims["utilisateur"]
    if header.startswith("Basic "):
        try:
            return base64.b64decode(header[6:], validate=True).decode().split(":")[0]
        except ValueError:
            return None
    return None


@pytest.mark.parametrize("chosen", [False, True])
def test_erase_users(spark, case, chosen):
    fold = lambda name: unicodedata.normalize("NFC", name).lower()
    callers = {r["seq"]: named(r["auth_header"]) for r in case.raw}
    owners = {"accounts": list(case.accounts), "articles": [a["author"] for a in case.articles], "reactions": [r["username"] for r in case.reactions],
              "vote_history": [v["username"] for v in case.history], "raw_requests": [c for c in callers.values() if c is not None]}
    asked = [case.articles[0]["author"].upper(), case.reactions[0]["username"], "nobody"] if chosen else None
    gone = {fold(n) for n in asked} if chosen else {fold(n) for names in owners.values() for n in names} - {fold(n) for n in case.accounts}
    out = new_work_dir(spark, "erase-test")
    got = {r["username"]: tuple(r)[1:] for r in jobs.erase_users(spark, case.tables, asked, out).collect()}
    counts = {table: Counter(map(fold, names)) for table, names in owners.items()}
    assert got == {n: tuple(counts[t][n] for t in PEOPLE) for n in gone if any(counts[t][n] for t in PEOPLE)}
    for table, (column, _) in PEOPLE.items():
        written, given = spark.read.parquet(f"{out}/{table}"), tb.read_table(spark, case.tables, table)
        assert written.schema == given.schema
        if table == "raw_requests":
            kept = Counter(r["seq"] for r in case.raw if callers[r["seq"]] is None or fold(callers[r["seq"]]) not in gone)
            assert Counter(r["seq"] for r in written.select("seq").collect()) == kept
        else:
            assert rows(written) == Counter(tuple(r) for r in given.collect() if fold(r[column]) not in gone)
