"""The word index and the ranking of authors against plain Python."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gazette import jobs
from gazette.operators.influence import RECIPROCAL_LIKERS_SQL, author_influence
from gazette.operators.search import article_search_index, search_articles, write_search_index
from gazette.session import new_work_dir
from gazette.sources import tables as tb
from tests.compare import assert_same_rows
from tests.conftest import duck


def terms(text: str) -> list[str]:
    kinds = lambda c: unicodedata.category(c)
    folded = unicodedata.normalize("NFKC", text).lower()
    spaced = "".join(c if kinds(c)[0] in "LM" or kinds(c) == "Nd" else " " for c in folded)
    return [w for w in spaced.split(" ") if any(kinds(c)[0] == "L" or kinds(c) == "Nd" for c in w)]


def weights(contents: dict[int, str]) -> dict[tuple[str, int], tuple[int, float]]:
    counts = {a: Counter(terms(t)) for a, t in contents.items() if terms(t)}
    df = Counter(w for c in counts.values() for w in c)
    n, mean = len(counts), sum(c.total() for c in counts.values()) / max(len(counts), 1)
    return {(w, a): (tf, math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * c.total() / mean)))
            for a, c in counts.items() for w, tf in c.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_has_every_term_with_its_weight(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {(r["term"], r["article_id"]): (r["tf"], pytest.approx(r["weight"])) for r in jobs.article_search_index(spark, tables).collect()}
    assert weights({r["article_id"]: r["content"] for r in tb.read_articles(spark, tables).collect()}) == got


def test_search_on_made_up_articles(spark):
    texts = {1: "The cat, the CAT.", 2: "ﬁne Café 12 _ ́", 3: "café cat", 4: "... !", 5: "", 6: None, 7: "x" * 300_000 + " cat"}
    articles = spark.createDataFrame(list(texts.items()), "article_id long, content string")
    index = article_search_index(articles).cache()
    assert {(r["term"], r["article_id"]) for r in index.collect()} == set(weights({a: t or "" for a, t in texts.items()}))
    assert {"fine", "café", "12"} <= {r["term"] for r in index.where("article_id = 2").collect()}
    assert [r["article_id"] for r in search_articles(index, "(Café)  cat cat").collect()][0] == 3
    assert search_articles(index, "?!").count() == 0
    assert article_search_index(articles.where("false")).count() == 0


def test_one_term_is_found_in_few_row_groups(spark):
    # Made up for the test: one word that every article has, and many rare ones.
    articles = spark.range(20_000).select(F.col("id").alias("article_id"), F.concat_ws(" ", F.lit("common"), *[F.md5((F.col("id") * 8 + i).cast("string")) for i in range(8)]).alias("content"))
    path = new_work_dir(spark, "index-test")
    index = write_search_index(article_search_index(articles), path, row_group_bytes=200_000)
    term = index.where("article_id = 77 and term <> 'common'").first()["term"]
    groups = [pq.ParquetFile(f).metadata.row_group(i) for f in [u.removeprefix("file://") for u in index.inputFiles()]
              for i in range(pq.ParquetFile(f).metadata.num_row_groups)]
    names = [groups[0].column(i).path_in_schema for i in range(groups[0].num_columns)]
    spans = [g.column(names.index("term")).statistics for g in groups]
    assert len(groups) > 20
    assert 1 <= sum(s.min <= term <= s.max for s in spans) <= 2
    assert index.where(F.col("term") == term).count() == 1


def solved_influence(articles, reactions) -> dict[str, tuple[float, int]]:
    """The exact solution by linear algebra."""
    author = {r["article_id"]: r["author"] for r in articles}
    likes = {(r["username"], r["article_id"]) for r in reactions if r["vote"] == 1 and r["article_id"] in author}
    people = sorted(set(author.values()) | {u for u, _ in likes})
    at = {u: i for i, u in enumerate(people)}
    given = np.zeros((len(people), len(people)))
    for u, a in likes:
        if u != author[a]:
            given[at[author[a]], at[u]] += 1
    out = given.sum(0)
    passed = np.where(out > 0, given / np.where(out > 0, out, 1), 1 / len(people))
    x = np.linalg.solve(np.eye(len(people)) - 0.85 * passed, np.full(len(people), 0.15 / len(people)))
    return {u: (x[i], int((given[i] > 0).sum())) for u, i in at.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_is_close_to_the_solution(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r["username"]: r for r in jobs.author_influence(spark, tables).collect()}
    want = solved_influence(tb.read_articles(spark, tables).collect(), tb.read_reactions(spark, tables).collect())
    assert got.keys() == want.keys()
    assert sum(r["influence"] for r in got.values()) == pytest.approx(1)
    for name, (influence, likers) in want.items():
        assert got[name]["influence"] == pytest.approx(influence, rel=1e-3)
        assert got[name]["likers"] == likers


def test_influence_on_loops_chains_and_no_likes(spark):
    # Made up for the test: two who only like each other, a chain, and a reader without articles.
    articles = spark.createDataFrame([(i, name) for i, name in enumerate("abcdef")], "article_id long, author string")
    likes = [(1, "a"), (0, "b"), (3, "c"), (4, "d"), (5, "e"), (0, "r"), (0, "a"), (99, "z")]
    reactions = spark.createDataFrame([(a, u, 1) for a, u in likes] + [(2, "a", -1)], "article_id long, username string, vote int")
    want = solved_influence(articles.collect(), reactions.collect())
    got = {r["username"]: r["influence"] for r in author_influence(articles, reactions).collect()}
    assert got == {name: pytest.approx(influence, rel=1e-3) for name, (influence, _) in want.items()}
    none = author_influence(articles, reactions.where("false")).collect()
    assert all(r["influence"] == pytest.approx(1 / 6) and r["likers"] == 0 for r in none) and len(none) == 6
    assert author_influence(articles.where("false"), reactions).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reciprocal_likers(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(jobs.reciprocal_likers(spark, tables), duck(tables), RECIPROCAL_LIKERS_SQL)
