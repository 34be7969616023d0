"""Order-dependent operators that stay distributed.

A window over the whole log, or over one very popular article, would run in
a single task. These operators cut the order key (``seq``) into contiguous
buckets sized from the data, work inside each (key, bucket) group, combine
the small per-bucket summaries with a second window, and join the offsets
back. A hot key is spread over as many tasks as it has buckets, and the
summary table holds one row per (key, bucket).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_ROWS_CONF = "spark.gazette.seqBucketRows"
DEFAULT_BUCKET_ROWS = 2_000_000


@dataclass(frozen=True)
class SeqBuckets:
    """Contiguous buckets of an order key that begin at ``cuts``; ``low`` is its smallest value."""

    low: int
    cuts: tuple[int, ...] = ()

    def bucket(self, col: str | Column) -> Column:
        """How many cuts are not above the value, by binary search; NULL for NULL."""
        c = F.col(col) if isinstance(col, str) else col
        found = F.lit(0)
        if self.cuts:
            cuts = F.lit(list(self.cuts)).cast("array<bigint>")
            steps = F.lit([1 << k for k in reversed(range(len(self.cuts).bit_length()))])
            found = F.aggregate(steps, found, lambda at, step: at + F.when(F.get(cuts, at + step - 1) <= c, step).otherwise(0))
        return F.when(c.isNotNull(), found.cast("bigint"))

    @classmethod
    def of(cls, df: DataFrame, order_col: str, rows_per_bucket: int | None = None) -> "SeqBuckets":
        """Buckets of about ``rows_per_bucket`` rows each, however unevenly the values lie.

        One small aggregate, and for several buckets another for the quantiles to cut at.
        """
        spark = df.sparkSession
        target = rows_per_bucket or int(spark.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS)))
        low, n = df.agg(F.min(order_col), F.count(order_col)).first()
        buckets = math.ceil(n / max(1, target))
        if buckets < 2:
            return cls(int(low or 0))
        shares = [i / buckets for i in range(1, buckets)]
        cuts = df.agg(F.percentile_approx(order_col, shares, max(10_000, 20 * buckets))).first()[0]
        return cls(int(low), tuple(sorted({int(c) for c in cuts})))


def _null_free(df: DataFrame, cols: list[str]) -> tuple[list[Column], list[str]]:
    """Null-free stand-ins for ``cols``: each value with NULL replaced, plus an is-NULL flag.

    Grouping or joining on the stand-ins matches NULL with NULL, as a
    null-safe comparison would, while staying a plain equi-join that can
    reuse the partitioning of the grouped rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs, names = [], []
    for i, c in enumerate(cols):
        t = types[c]
        if isinstance(t, T.StringType):
            filled = F.coalesce(F.col(c), F.lit(""))
        elif isinstance(t, T.BooleanType):
            filled = F.coalesce(F.col(c), F.lit(False))
        elif isinstance(t, T.NumericType):
            filled = F.coalesce(F.col(c), F.lit(0).cast(t))
        else:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(""))
        exprs += [filled.alias(f"__nk_{i}"), F.col(c).isNull().alias(f"__nn_{i}")]
        names += [f"__nk_{i}", f"__nn_{i}"]
    return exprs, names


def keyed_prefix(df: DataFrame, keys: list[str], order_col: str, buckets: SeqBuckets,
                 sums: dict[str, Column] | None = None, lasts: dict[str, Column] | None = None,
                 inclusive: bool = True) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order_col`` order.

    ``sums``: output name -> numeric column, summed over earlier rows (and
    the current one when ``inclusive``). ``lasts``: output name -> column,
    the latest non-NULL value over the same rows. Order values are assumed
    distinct within a key; NULL keys form their own group.

    The rows are shuffled on (key, bucket) for the windows, and the final
    equi-join with the offsets table (one row per (key, bucket)) keeps that
    partitioning, so only the small side moves again. The input is read
    twice (windows and bucket totals); materialise an expensive input first.
    """
    sums = sums or {}
    lasts = lasts or {}
    tmp = {n: f"__v_{i}" for i, n in enumerate(list(sums) + list(lasts))}
    with_bucket = df.select("*", buckets.bucket(order_col).alias("__bucket"))
    key_exprs, key_names = _null_free(with_bucket, keys)
    bucket_exprs = [F.coalesce(F.col("__bucket"), F.lit(0).cast("bigint")).alias("__bk"),
                    F.col("__bucket").isNull().alias("__bn")]
    part = key_names + ["__bk", "__bn"]
    base = with_bucket.select("*", *key_exprs, *bucket_exprs,
                              *[c.alias(tmp[n]) for n, c in {**sums, **lasts}.items()])
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    local = base.select(
        *df.columns, *part,
        *[F.sum(tmp[n]).over(w_local).alias(f"__ls_{n}") for n in sums],
        *[F.last(tmp[n], ignorenulls=True).over(w_local).alias(f"__ll_{n}") for n in lasts])

    totals = base.groupBy(*part).agg(
        F.max("__bucket").alias("__bucket"),
        *[F.sum(tmp[n]).alias(f"__bs_{n}") for n in sums],
        *[F.max_by(tmp[n], F.when(F.col(tmp[n]).isNotNull(), F.col(order_col))).alias(f"__bl_{n}")
          for n in lasts])
    w_prev = (Window.partitionBy(*key_names) if keys else Window.partitionBy()).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        *[F.sum(f"__bs_{n}").over(w_prev).alias(f"__ps_{n}") for n in sums],
        *[F.last(f"__bl_{n}", ignorenulls=True).over(w_prev).alias(f"__pl_{n}") for n in lasts])

    joined = local.join(offsets, part, "left")
    return joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"__ps_{n}"), F.lit(0)) + F.coalesce(F.col(f"__ls_{n}"), F.lit(0))).alias(n)
          for n in sums],
        *[F.coalesce(F.col(f"__ll_{n}"), F.col(f"__pl_{n}")).alias(n) for n in lasts])


def dense_rank_by(df: DataFrame, order_col: str, out_col: str, buckets: SeqBuckets | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order_col`` order without a single-task global window."""
    buckets = buckets or SeqBuckets.of(df, order_col)
    return keyed_prefix(df, [], order_col, buckets, sums={out_col: F.lit(1).cast("bigint")})


def suffix_min_by_seq(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      buckets: SeqBuckets | None = None) -> DataFrame:
    """Minimum of ``value_col`` over rows with a strictly larger ``order_col``.

    Windows run backwards: a frame that ends at the last row would be computed anew for every row.
    """
    buckets = buckets or SeqBuckets.of(df, order_col)
    base = df.withColumn("__bucket", buckets.bucket(order_col))
    w_local = Window.partitionBy("__bucket").orderBy(F.desc(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("__local_min", F.min(value_col).over(w_local))
    totals = base.groupBy("__bucket").agg(F.min(value_col).alias("__bmin"))
    w_next = Window.partitionBy().orderBy(F.desc("__bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.min("__bmin").over(w_next).alias("__next_min"))
    return (local.join(offsets, "__bucket", "left")
            .withColumn(out_col, F.least("__local_min", "__next_min"))
            .drop("__bucket", "__local_min", "__next_min"))
