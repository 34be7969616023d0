"""Parquet readers with explicit schemas.

Every reader states its schema, so no file is sampled for inference and a
file with a drifted schema fails loudly instead of silently changing types.
Callers that keep the tables elsewhere (JDBC, a catalog) can build the same
DataFrames themselves; every operator takes DataFrames, not paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas

ARTICLE_COUNTER = "article_id"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts without the password hash, which no job needs."""
    return read_table(spark, base_dir, "accounts").select("username", "role")


def read_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "articles")


def read_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reactions")


def read_vote_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vote_history")


def read_raw_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_requests")


def read_id_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "id_counters")


def high_water_mark(id_counters: DataFrame, counter: str = ARTICLE_COUNTER) -> int:
    """The largest id ever issued for ``counter`` (one row per counter)."""
    row = id_counters.where(F.col("counter") == counter).agg(F.max("last_value")).first()
    if row is None or row[0] is None:
        raise ValueError(f"id_counters has no row for counter {counter!r}")
    return int(row[0])


@dataclass
class ServiceTables:
    """The service's tables as DataFrames, plus the article id high-water mark."""

    accounts: DataFrame
    articles: DataFrame
    reactions: DataFrame
    raw_requests: DataFrame
    id_counters: DataFrame

    @property
    def high_water(self) -> int:
        return high_water_mark(self.id_counters)


def load_tables(spark: SparkSession, base_dir: str) -> ServiceTables:
    """All five service tables from one folder of Parquet files."""
    return ServiceTables(
        accounts=read_accounts(spark, base_dir),
        articles=read_articles(spark, base_dir),
        reactions=read_reactions(spark, base_dir),
        raw_requests=read_raw_requests(spark, base_dir),
        id_counters=read_id_counters(spark, base_dir),
    )
