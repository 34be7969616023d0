"""Sketch-based estimates for very large tables and very popular keys.

Distinct counts use Spark's HLL sketches (mergeable, small for small groups,
fixed size for huge ones); quantiles use ``percentile_approx``. Both combine
map-side, so a hot article never funnels its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.operators.views import DISLIKE, LIKE

# log2 of the HLL sketch size; 2^14 registers give about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct(col: str) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col`` (0 when none).

    Hashes are fed to the sketch, as it leaves out empty strings.
    """
    hashes = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashes, HLL_LG_K)), F.lit(0)).cast("double")


def approx_distinct_voters(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per article, the estimated number of distinct users with a 1 or -1 vote."""
    est = (reactions.where(F.col("vote").isin(LIKE, DISLIKE))
           .groupBy("article_id").agg(approx_distinct("username").alias("voters_estimate")))
    return (articles.select("article_id").join(est, "article_id", "left")
            .select("article_id", F.coalesce("voters_estimate", F.lit(0.0)).alias("voters_estimate")))


def approx_daily_callers(audited: DataFrame) -> DataFrame:
    """Estimated distinct signed-in users per calendar day of ``ts``.

    ``audited`` has ``ts``, ``auth_state`` and ``username``. Sketches ignore
    repeated values, so repeated deliveries cannot raise the estimate.
    """
    return (audited.where(F.col("auth_state") == "valid")
            .groupBy(F.to_date("ts").alias("day"))
            .agg(approx_distinct("username").alias("callers_estimate")))


def hot_targets(requests: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Article ids drawing at least ``min_share`` of the requests that name an id.

    One aggregation with map-side combining counts every id (the number of
    ids is bounded by the article space, not the log); the total comes from
    the aggregated table. The default share sits between the 1% that must be
    reported and the 0.5% that must not.
    """
    named = requests.where(F.col("article_id").isNotNull())
    per_id = named.groupBy("article_id").agg(F.count(F.lit(1)).alias("c"))
    # The total is a one-row aggregate; it is attached by a broadcast join on a constant key.
    total = per_id.agg(F.sum("c").alias("n")).withColumn("one", F.lit(1))
    return (per_id.withColumn("one", F.lit(1)).join(F.broadcast(total), "one")
            .where(F.col("c") >= F.lit(min_share) * F.col("n"))
            .select("article_id", F.col("c").cast("double").alias("requests_estimate")))


def content_length_quantiles(articles: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of content length in code points (rank error about 1/accuracy)."""
    lengths = articles.select(F.char_length("content").alias("len"))
    est = lengths.agg(F.percentile_approx("len", list(qs), accuracy).alias("est"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                             F.col("est").alias("e"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.e").cast("bigint").alias("length_estimate"))


def top_requested(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids most named by requests (ties by smaller id), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once.
    """
    counts = requests.where(F.col("article_id").isNotNull()).groupBy("article_id") \
        .agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.desc("requests"), F.asc("article_id")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc("article_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "article_id", "requests")


# ---- reference SQL (DuckDB dialect) ----

TOP_REQUESTED_ARTICLES_SQL = r"""
WITH r AS (SELECT DISTINCT seq,
             CASE WHEN regexp_matches(regexp_replace(params['id'], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                  THEN TRY_CAST(regexp_replace(params['id'], '^\s+|\s+$', '', 'g') AS BIGINT) END AS article_id
           FROM raw_requests),
c AS (SELECT article_id, count(*) AS requests FROM r WHERE article_id IS NOT NULL GROUP BY article_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, article_id) AS INTEGER) AS rank, article_id, requests
FROM c ORDER BY requests DESC, article_id LIMIT 10
"""
