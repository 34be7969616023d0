"""Fingerprints that follow the edit distance of two texts, not only the words they share.

Order MinHash: every run of ``WIDTH`` words is hashed and numbered by its occurrence, so repeats count. The
``PICKS`` runs with the smallest hashes are selected and kept in the order in which the text has them. Each ``TUPLE`` of
neighbours among them is hashed together, and these hashes are the fingerprint. A changed passage
costs the tuples inside it, and a passage that moves costs those at its ends.

Everything runs in built-in DataFrame functions, one text at a time, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
PICKS = 64
TUPLE = 2
#: Longer words are cut, so that texts in scripts without spaces have several words too.
WORD = r"[^\x20\x09-\x0D]{1,16}"


def _hash_neighbours(items: str, count: int) -> Column:
    """A hash of each ``count`` items in a row; of all of them if there are fewer."""
    size = F.size(items)
    starts = F.slice(items, 1, F.greatest(size - (count - 1), F.least(size, F.lit(1))))
    return F.transform(starts, lambda item, i: F.xxhash64(item, *[F.get(F.col(items), i + k) for k in range(1, count)]))


def _number_repeats(runs: str, ranked: str, steps: str) -> list[dict[str, Column]]:
    """Column steps that end in ``runs`` with the second and later occurrences of a hash told apart.

    Equal hashes are neighbours once sorted. How many stand before one is found by halving steps,
    so a text that repeats one word a million times takes no longer than others.
    """
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    placed = F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    halving = F.transform(F.sequence(F.log2(F.size(runs)).cast("int"), F.lit(0), F.lit(-1)), lambda s: F.pow(F.lit(2), s).cast("int"))

    def numbered(run: Column, at: Column) -> Column:
        before = F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(F.get(F.col(ranked), at - n - step).h == run.h, step).otherwise(0))
        twin = F.get(F.col(ranked), at - 1).h == run.h
        return F.struct(run.i.alias("i"), F.when(twin, F.xxhash64(run.h, before)).otherwise(run.h).alias("h"))

    in_order = F.sort_array(F.transform(ranked, numbered))
    return [{ranked: F.when(repeats, F.sort_array(placed)), steps: F.when(repeats, halving)},
            {runs: F.when(F.col(ranked).isNull(), F.col(runs)).otherwise(F.transform(in_order, lambda run: run.h))}]


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as column ``name``, an array of hashes in text order.

    Equal texts have equal fingerprints, and white space makes no difference. NULL, empty and blank texts have an empty
    one. Texts of fewer than ``WIDTH`` words count as one run. Other columns pass through unchanged.
    """
    words, runs, ranked, steps, picks = (f"__{name}_{part}" for part in ("words", "runs", "ranked", "steps", "picks"))
    out = (df.withColumn(words, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)))
           .withColumn(runs, _hash_neighbours(words, WIDTH)))
    for step in _number_repeats(runs, ranked, steps):
        out = out.withColumns(step)
    smallest = F.slice(F.sort_array(runs), 1, PICKS)
    return (out.withColumn(picks, F.array_intersect(F.col(runs), smallest))
            .withColumn(name, _hash_neighbours(picks, TUPLE))
            .drop(words, runs, ranked, steps, picks))


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among those of two fingerprints, 0 to 1; 1 if both are empty, NULL if one is NULL."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).when(either > 0, F.size(F.array_intersect(a, b)) / either)


def as_text(fingerprint: str) -> Column:
    """The fingerprint in hexadecimal digits, eight for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8))), "")
