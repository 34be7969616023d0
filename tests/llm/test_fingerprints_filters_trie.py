"""Order-aware fingerprints, the filter audit and the conversation trie against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import struct
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import pytest
import xxhash

from gazette.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters, lattice_edges
from gazette.llm.order_minhash import PICKS, TUPLE, WIDTH, as_text, likeness, with_fingerprint
from gazette.llm.prefix_trie import prefix_trie
from tests.compare import assert_same_rows

LONG_TEXT = 4_500_000


def made_up_texts() -> list[str | None]:
    """Made up for the test: random words, copies, moved and changed halves, and odd texts."""
    rng = random.Random(11)
    write = lambda n: " ".join(rng.choices([f"w{i}" for i in range(400)], k=n))
    texts: list[str | None] = [write(rng.randint(1, 400)) for _ in range(25)]
    first, second = write(300), write(300)
    texts += [f"{first} {second}", f"{second} {first}", f"{first} {write(300)}", f"{first} {second}", "a " * 300, "a " * 301, "a b " * 200,
              None, "", " \n\t", "one", "x" * 1000, "日本語" * 200, "# A B C D", "ÄÖÜ ABC", write(LONG_TEXT // 5)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None, "")[i % 4], 7, "x", 3) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, words int, part string, failed int").repartition(3).cache()


# ---- fingerprints ----

def combined(*values) -> int:
    """The 64-bit hash of several values in a row, as Spark's ``xxhash64`` gives it."""
    seed = 42
    for kind, v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if kind == "s" else struct.pack(f"<{kind}", v), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def fingerprint(text: str | None) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]{1,16}", text or "")
    seen, runs = Counter(), []
    for i in range(max(len(words) - WIDTH + 1, min(len(words), 1))):
        h = combined(*[("s", w) for w in words[i:i + WIDTH]])
        runs.append(combined(("q", h), ("i", seen[h])) if seen[h] else h)
        seen[h] += 1
    smallest = set(sorted(runs)[:PICKS])
    picks = [h for h in runs if h in smallest]
    return [combined(*[("q", h) for h in picks[i:i + TUPLE]]) for i in range(max(len(picks) - TUPLE + 1, min(len(picks), 1)))]


def test_fingerprints_match_a_plain_model(docs):
    got = {r["doc_id"]: r for r in with_fingerprint(docs, "text", "print").select("*", as_text("print").alias("shown")).collect()}
    assert len(got) == docs.count()
    for i, text in enumerate(made_up_texts()):
        want = fingerprint(text)
        assert got[i]["print"] == want, i
        assert got[i]["shown"] == "".join(f"{h & 0xFFFFFFFF:08X}" for h in want)
        assert (got[i]["words"], got[i]["part"]) == (7, "x")


def test_likeness_follows_order_and_edits(docs):
    prints = with_fingerprint(docs, "text", "print").select("doc_id", "print")
    pairs = prints.alias("a").crossJoin(prints.alias("b")).select("a.doc_id", "b.doc_id", likeness("a.print", "b.print"))
    near = {(a, b): x for a, b, x in pairs.collect()}
    assert near[25, 28] == 1 and near[32, 33] == near[33, 34] == 1
    assert near[32, 25] == 0
    assert 0.2 < near[25, 27] < 0.6  # one half of two is shared
    assert 0.8 < near[25, 26] < 1    # both halves are shared, in the other order
    assert near[29, 30] < 1          # one repetition more is another text
    assert near[0, 1] < 0.1


# ---- filter audit ----

def test_lattice_counts_every_order_once():
    walked = Counter()
    for order in permutations(range(4)):
        for at, f in enumerate(order):
            walked[sum(1 << g for g in order[:at]), f] += 1
    assert lattice_edges(4) == walked


def test_filter_audit_matches_walking_every_order(spark, docs):
    # Labels made up for the test; some name no document.
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0), 1) for i in range(0, 60, 2)] + [(1, None, None, 1)],
                                   "doc_id long, quality int, toxic int, part int")
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "lang").toArrow())
    con.register("labels", labels.drop("part").toArrow())
    audit = audit_filters(docs, labels)
    assert_same_rows(audit, con, FILTER_AUDIT_SQL)
    assert audit.count() == 3 * 120 * 5
    assert audit_filters(docs.where("doc_id < 0"), labels).count() == 0


def test_rows_that_repeat_a_document_are_duplicates(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, None)], "doc_id long, text string").selectExpr("*", "'en' lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = {r["filter_order"]: r for r in audit_filters(docs, labels).where("step = 1").collect()}
    assert (first["EABCD"]["kept"], first["EABCD"]["removed"]) == (3, 2)
    assert (first["ABCDE"]["kept"], first["ABCDE"]["removed"]) == (0, 5)


# ---- conversation trie ----

def made_up_turns() -> list[tuple]:
    """Made up for the test: conversations that share openings, one very common, some empty, and one very long turn."""
    rng = random.Random(5)
    rows = []
    for c in range(-20, 150):
        said = ["hi", None, "é"] if c % 3 == 0 else [rng.choice("ab") for _ in range(rng.randint(0, 6))]
        rows += [(c, None if t == 0 else t, rng.choice(["user", None]) if c % 3 else "user", text) for t, text in enumerate(said)]
    rows += [(500, t, "user", "ü" * (t % 3)) for t in range(300)] + [(501, 0, "user", "z" * LONG_TEXT), (502, 0, "user", "z" * LONG_TEXT), (None, 1, "user", "lost")]
    rng.shuffle(rows)
    return rows


def trie_of(turns: list[tuple], ids: list[int]) -> Counter:
    talks = {c: [] for c in ids}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(talks[c], key=lambda t: t[:2] if t[0] else (False, 0))] for c in sorted(talks)}
    members, children = defaultdict(list), defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    rows, leaves, saved = Counter(), Counter(), Counter()
    for opening in sorted(members, key=len, reverse=True):
        own = members[opening]
        if opening:
            children[opening[:-1]].append(opening)
            saved[opening] += (len(own) - 1) * len(opening[-1][1].encode())
        leaves[opening] += sum(leaves[c] for c in children[opening]) or 1
        saved[opening] += sum(saved[c] for c in children[opening])
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(opening))
        rows[own[0], len(opening), members[opening[:-1]][0] if opening else None, len(own), len(children[opening]), leaves[opening],
             saved[opening], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_trie_matches_all_prefixes(spark, batch):
    turns, ids = made_up_turns(), [*range(-20, 160), 7, 7]
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        given = spark.createDataFrame([(*t, b"x", 1) for t in turns], "conv_id long, turn long, role string, text string, path binary, node int").repartition(5)
        found = prefix_trie(given, spark.createDataFrame([(c,) for c in ids], "conv_id long"))
        assert Counter(tuple(r) for r in found.collect()) == trie_of(turns, ids)
        assert prefix_trie(given.where("false")).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
