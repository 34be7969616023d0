"""Vector search against all inner products, and page text against its expected layout."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gazette.llm import vector_search
from gazette.llm.html_text import extract_text, page_text


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 6)).round(1)  # rounding makes ties
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(600, None, "x"), (601, [1.0, None] + [0.0] * 4, "x"), (602, [math.nan] + [1.0] * 5, "x"), (603, [math.inf] + [1.0] * 5, "x"), (604, [9.0] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard string")
    got = vector_search.top_k(table, F.col("vec_id") % 20 == 0).collect()
    known = {i: np.floor(np.array(v) * 1024).astype(int) for i, v, _ in rows if i < 600 or i == 604}
    want = []
    for q in range(0, 600, 20):
        best = sorted((-int(v @ known[q]), i) for i, v in known.items() if i != q)[:10]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == want
    few = vector_search.top_k(table.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert vector_search.top_k(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_page_layout():
    page = """<title>no</title><h1>Head &amp; more</h1><p>One <b>two</b><p>Next<br>line<ul><li>a<li>b<ol><li>x<li>y</ol></ul>
        <table><tr><th>Name<th>Age<tr><td>Bo</td><td>5</td></tr><tr><td>Christina<td>41</table>
        <div hidden>no</div><span style="display: none">no</span><script>"</p>no"</script>end < 3"""
    assert page_text(page) == ("Head & more\n\nOne two\n\nNext\nline\n\n- a\n- b\n  1. x\n  2. y\n\n"
                               "Name       Age\nBo         5\nChristina  41\n\nend < 3")


def test_visible_text_is_kept():
    assert page_text("""<div title="A hidden gem">a</div><div class='menu hidden large'>b</div><p data-x="style=display:none">c""") == "a\nb\n\nc"
    assert page_text("""<p title="x" hidden>a</p><p HIDDEN=''>b</p><p class=x style='color: red; display:none'>c</p>d""") == "d"
    assert page_text("<head><meta charset=utf-8><title>no</title><p>One<p>Two") == "One\n\nTwo"
    assert page_text("<head><style>no</style>\n<noscript><img></noscript> Just text") == "Just text"
    assert page_text("<table><tr>see <b>this</b> row<td>1<td>2</tr><tr><td>3<td>4</table>") == "see this row\n1  2\n3  4"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<div>" * 5000 + "deep"), (4, "<table>" * 60 + "x"), (5, "</p></div>cut <a href='"), (5, "</p></div>cut <a href='")]
    got = [(r["page_id"], r["text"]) for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()]
    assert sorted(got) == [(1, ""), (2, ""), (3, "deep"), (4, "x"), (5, "cut <a href='"), (5, "cut <a href='")]


def test_vectors_meet_those_of_their_length(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, [0.0, 1.0]), (4, [2.0]), (5, [1.0, 1.0, 1.0])]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in got) == [(1, 3, 2 << 20), (2, 4, 6 << 20), (3, 1, 2 << 20), (4, 2, 6 << 20)]


@pytest.mark.parametrize(("page", "text"), [
    ("<p>x<hr>y", "x\n\ny"),
    ("x<hr>y", "x\ny"),
    ("<select><option>one<option>two</select>", "one\ntwo"),
    ("<ul><li><p>first</p><p>more</p><li><div>second</div><li></li></ul>end", "- first\nmore\n- second\n-\n\nend"),
    ("<div hidden>no</span> no</div>yes", "yes"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>", "yes"),
    ("<table><tr><td><p>One<p>Two<ul><li>a<li>b</ul><td>right<tr><td>low<td>end</table>", "One  right\nTwo\n- a\n- b\nlow  end"),
    ("<table><tr><td colspan=2>both<td>c<tr><td>first<td>second<td>third</table>", "both           c\nfirst  second  third"),
])
def test_pages_as_a_browser_shows_them(page, text):
    assert page_text(page) == text
