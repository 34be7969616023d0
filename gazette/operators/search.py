"""A word index over all articles, and ranked full-text search with it.

The index has one row for each term and article with its BM25 weight, sorted by term over all
files. Parquet keeps the smallest and largest term of every file, row group and page, so a
search reads the few pages that hold its terms. A very common term spreads over several files.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.session import cut_lineage

#: BM25: how fast repeated occurrences of a term stop counting, and how much long articles are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
TERM = r"[\p{L}\p{M}\p{Nd}]*[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"
ROW_GROUP_BYTES = 16 << 20


@F.pandas_udf(T.StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Compatibility-normalised (NFKC), then lower-case text; NULL stays NULL."""
    return texts.map(lambda t: unicodedata.normalize("NFKC", t).lower() if isinstance(t, str) else None)


def with_terms(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the terms of column ``text`` as array ``terms``, in text order; only texts beyond ASCII pass through Python."""
    plain = F.coalesce(text, F.lit(""))
    beyond_ascii = F.when(plain.rlike(r"[^\x00-\x7F]"), plain)
    return (df.withColumn("terms", folded.asNondeterministic()(beyond_ascii))
            .withColumn("terms", F.regexp_extract_all(F.coalesce("terms", F.lower(plain)), F.lit(TERM), F.lit(0))))


def article_search_index(articles: DataFrame) -> DataFrame:
    """(term, article_id, tf, weight) for each term of each article.

    A term is a run of letters, marks and decimal digits with a letter or digit in it. Articles without terms have no rows and
    do not count in the averages. Terms are counted within each article before anything
    is shuffled, so a term that all articles share costs one row an article.
    """
    found = with_terms(articles.select("article_id", "content"), "content").where(F.size("terms") > 0)
    postings = cut_lineage(found.select("article_id", F.size("terms").cast("bigint").alias("length"), F.explode("terms").alias("term"))
                           .groupBy("article_id", "length", "term").agg(F.count("*").alias("tf")), "postings")
    size = postings.groupBy("article_id").agg(F.any_value("length").alias("length")).agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    spread = cut_lineage(postings.groupBy("term").agg(F.count("*").alias("df")), "terms")
    rarity = F.log(1 + (F.lit(size["n"]) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(size["mean"])
    weight = rarity * F.col("tf") * (SATURATION + 1) / (F.col("tf") + SATURATION * length)
    return postings.join(spread, "term").select("term", "article_id", "tf", weight.alias("weight"))


def write_search_index(index: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> DataFrame:
    """Write the index to the new folder ``path``, laid out by term, and return it read back."""
    ordered = cut_lineage(index, "search-index").repartitionByRange("term", "article_id").sortWithinPartitions("term", "article_id")
    ordered.write.mode("errorifexists").option("parquet.block.size", row_group_bytes).parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def search_articles(index: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The ``k`` articles that fit a query best: (article_id, score), best first, ties to smaller ids.

    Terms of the query are found as those of articles; repeated ones count once. A query without terms finds nothing.
    """
    asked = with_terms(index.sparkSession.createDataFrame([(query,)], "query string"), "query").first()["terms"]
    return (index.where(F.col("term").isin(sorted(set(asked)))).groupBy("article_id").agg(F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), "article_id").limit(k))
