"""How text filters interact: what each one removes in every order in which they could run.

A document is known by the set of filters that it fails, so an audit needs only how many
documents have each set. The filters already applied are a state in the lattice of all sets, and applying another
one is an edge. Paths counted forwards to a state and backwards from the end tell how many orders use
an edge, which weights its removals for the Shapley value. The steps of single orders are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Filter -> condition under which a text fails it. ``DUPLICATE`` is settled by comparing texts.
DUPLICATE = "E"
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbols",
    DUPLICATE: None,
}


def text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, text digest and the set of failed filters (bit i: filter i; never ``DUPLICATE``) of each document."""
    spaced = F.coalesce("text", F.lit(""))
    for c in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    counted = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"), spaced.alias("spaced"))
               .withColumn("words", F.array_remove(F.split("spaced", " "), ""))
               .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                       F.size("words").cast("bigint").alias("n_words"), F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct"),
                       F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("bigint").alias("n_capitals"),
                       F.char_length("text").cast("bigint").alias("n_chars"), F.col("text").rlike(r"[#$%&*|]").alias("has_symbols")))
    failed = F.lit(0)
    for i, condition in enumerate(FILTERS.values()):
        if condition:
            failed += F.when(F.expr(condition), 1 << i).otherwise(0)
    return counted.select("doc_id", "part", "digest", failed.alias("failed"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): how many documents of each part fail exactly each set of filters.

    Of equal texts all but the one with the smallest doc_id fail ``DUPLICATE``. So all documents are first
    counted as failing it, then one of each text is moved; a text that makes up a third of the table is
    combined before the shuffle and never gathered.
    """
    duplicate = 1 << list(FILTERS).index(DUPLICATE)
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    marked = text_failures(docs).join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    texts = cut_lineage(marked.groupBy("digest", *kind).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id")), "texts")
    all_rows = texts.select(*kind, "documents", (F.col("failed") + duplicate).alias("becomes"))
    first = texts.groupBy("digest").agg(F.min(F.struct("first_id", *kind)).alias("first")).select("first.*")
    moved = first.select(*kind, F.explode(F.array(F.struct(F.lit(1).cast("bigint").alias("documents"), F.col("failed").alias("becomes")),
                                                  F.struct(F.lit(-1).cast("bigint").alias("documents"), (F.col("failed") + duplicate).alias("becomes")))).alias("move"))
    changes = all_rows.unionByName(moved.select(*kind, "move.*"))
    return changes.groupBy("part", F.col("becomes").alias("failed")).agg(
        F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("good")).alias("good"),
        F.sum(F.col("documents") * F.col("toxic")).alias("toxic"))


def lattice_edges(filters: int) -> dict[tuple[int, int], int]:
    """(filters applied before, next filter) -> number of orders of all filters that take this step."""
    full = (1 << filters) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(full):
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] = reaching.get(state | 1 << f, 0) + reaching[state]
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state in range(full) for f in range(filters) if not state >> f & 1}


def audit_edges(counts: DataFrame, filters: int) -> DataFrame:
    """What each step of the lattice does in each part; one row for each part, ``before`` and ``filter``.

    ``kept``: documents left after it. ``removed``: removed by it, ``good_lost`` and ``toxic_lost`` of them so labelled.
    ``redundant``: fail it but had gone. ``unique_fails``: fail nothing else. ``shapley``: the filter's removals in all orders.
    """
    edges = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(f).alias("filter"), F.lit(orders).cast("bigint").alias("orders"))
                      for (before, f), orders in lattice_edges(filters).items()])
    steps = counts.select("*", F.inline(edges)).withColumn("bit", F.expr("shiftleft(1, filter)"))
    fails, gone = "failed & bit != 0", "failed & before != 0"
    total = lambda column, condition: F.sum(F.when(F.expr(condition), F.col(column)).otherwise(0))
    done = steps.groupBy("part", "before", "filter", "orders").agg(
        total("documents", f"not ({fails}) and not ({gone})").alias("kept"), total("documents", f"{fails} and not ({gone})").alias("removed"),
        total("documents", f"{fails} and {gone}").alias("redundant"), total("documents", "failed = bit").alias("unique_fails"),
        total("good", f"{fails} and not ({gone})").alias("good_lost"), total("toxic", f"{fails} and not ({gone})").alias("toxic_lost"))
    weighted = done.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    return done.join(weighted, ["part", "filter"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit for each part (lang; '' if NULL) and each step of each order of ``FILTERS``.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic. NULL and empty texts fail by their lack of words. Rows that
    repeat a doc_id count each, and as duplicates if their texts are equal. Documents without a label are neither good nor toxic.
    An empty table gives no rows. Columns: part, filter_order, step and those of ``audit_edges``.
    """
    names = list(FILTERS)
    steps = [("".join(names[f] for f in order), at + 1, sum(1 << f for f in order[:at]), f)
             for order in permutations(range(len(names))) for at, f in enumerate(order)]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    edges = cut_lineage(audit_edges(failure_counts(docs, labels), len(names)), "filter-edges")
    return edges.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


# Reference SQL (DuckDB dialect) for whole tables with distinct doc_ids: every order is walked on its own.
FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS w
    FROM documents),
failed AS (
    SELECT doc_id, part, [
        len(w) < 200, 100 * len(list_distinct(w)) < 50 * len(w),
        100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 3 * length(text),
        regexp_matches(text, '[#$%&*|]'), doc_id > min(doc_id) OVER (PARTITION BY text)] AS f
    FROM words),
docs AS (
    SELECT part, f, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM failed LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5),
steps AS (
    SELECT filter_order, step,
           list_transform(string_split(filter_order[1:step - 1], ''), lambda x: ascii(x) - 64) AS earlier,
           ascii(filter_order[step:step]) - 64 AS now
    FROM orders, range(1, 6) r(step)),
kinds AS (SELECT part, f, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM docs GROUP BY part, f),
walked AS (
    SELECT *, step > 1 AND len(list_filter(earlier, lambda x: f[x])) > 0 AS gone FROM kinds, steps),
done AS (
    SELECT part, filter_order, step::INT AS step, now,
           coalesce(sum(n) FILTER (NOT gone AND NOT f[now]), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (NOT gone AND f[now]), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (gone AND f[now]), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (f[now] AND len(list_filter(f, lambda x: x)) = 1), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND f[now]), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (NOT gone AND f[now]), 0)::BIGINT AS toxic_lost
    FROM walked GROUP BY ALL)
SELECT * EXCLUDE now, sum(removed) OVER (PARTITION BY part, now)::BIGINT AS shapley FROM done
"""
