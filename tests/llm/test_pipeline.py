"""The corpus pipeline, stage by stage, on made-up documents with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from gazette.session import cut_lineage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, kept string, component string, n_removed int"


def made_up_documents() -> list[tuple]:
    """Made up for the test: plain texts, copies, near copies, a shared passage, texts of marks, and rows that lack something."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 7))) for _ in range(3000)]
    write = lambda lines: "\n".join(" ".join(rng.choices(vocabulary, k=10)).capitalize() + "." for _ in range(lines))
    texts: dict[int | None, str | None] = {i: write(rng.randint(8, 20)) for i in range(60)}
    passage = write(6)
    texts |= {60: texts[3], 61: texts[4] + " More.", 62: f"{write(9)}\n{passage}\n{write(9)}", 63: f"{write(9)}\n{passage}\n{write(9)}"}
    texts |= {70 + i: " | ".join(write(10).split()) for i in range(8)} | {80: None, 81: "", 82: " \n", 83: "short", None: write(12)}
    rows = [(i, t, "en", "big" if (i or 0) % 6 else "small", len(t or ""), 5, "x", None, 7) for i, t in texts.items()]
    return [*rows, rows[10]]


@pytest.fixture(scope="module")
def stages(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    out = {"documents": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, ""), name)
        out[name] = docs.collect()
        assert name == "packing" or docs.columns == [x.split()[0] for x in SCHEMA.split(", ")]
    return out


def ids(rows):
    return Counter(r["doc_id"] for r in rows)


def test_poor_and_empty_documents_go_first(stages):
    want = [i for i in [*range(64), None]]
    assert ids(stages["quality"]) == Counter([*want, 10])


def test_one_of_each_group_stays(stages):
    assert ids(stages["near_duplicates"]) == Counter(i for i in [*range(64), None] if i not in (60, 61))


def test_shared_passages_are_cut_and_the_rest_stays(stages):
    before = {r["doc_id"]: r["text"] for r in stages["near_duplicates"]}
    after = {r["doc_id"]: r["text"] for r in stages["repeated_passages"]}
    raw = {i: t.encode() for i, t in before.items()}
    starts = Counter(x[j:j + 200] for x in raw.values() for j in range(len(x) - 199))
    changed = {i for i, x in raw.items() if any(starts[x[j:j + 200]] > 1 for j in range(len(x) - 199))}
    assert changed == {62, 63} == {i for i in before if before[i] != after[i]}
    assert all(r["n_chars"] == len(r["text"]) for r in stages["repeated_passages"])


def test_every_document_is_mixed_in_and_packed(stages):
    mixed = ids(stages["source_mix"])
    assert set(mixed) == set(ids(stages["repeated_passages"])) and max(mixed.values()) > 1
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = sum(len(encoder.encode(r["text"], add_special_tokens=False).ids) + 1 for r in stages["source_mix"])
    assert sum(r["length"] for r in stages["packing"]) == tokens
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in stages["packing"])
    for (a, at, length), (b, following, _) in zip(places, places[1:], strict=False):
        assert following == (at + length if a == b else 0)


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
