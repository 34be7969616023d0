"""Table and JSON sinks.

Tables are immutable: a job writes a new folder and readers switch to it.
Nothing is ever written over a folder that may still be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.functions.times import second_text
from gazette.sources.tables import ARTICLE_COUNTER


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return it read back.

    ``mode('errorifexists')`` refuses to replace an existing table. Sorting
    within files by the key lets later lookups skip row groups by min/max.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def write_high_water(spark: SparkSession, last_value: int, path: str) -> DataFrame:
    """Persist the article id high-water mark as a one-row ``id_counters`` table."""
    df = spark.createDataFrame([(ARTICLE_COUNTER, int(last_value))], schemas.ID_COUNTERS)
    return write_table(df.coalesce(1), path)


def feed_json_column(view: DataFrame) -> F.Column:
    """One JSON object per row with the view's columns in order, nulls kept.

    Timestamps are written as 'YYYY-MM-DD HH:MM:SS', the service's format.
    """
    fields = []
    for field in view.schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() == "timestamp_ntz":
            col = second_text(col)
        elif field.dataType.typeName() == "timestamp":
            col = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        fields.append(col.alias(field.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def export_json(view: DataFrame, path: str, key: str = "article_id") -> DataFrame:
    """Write ``view`` as JSON-lines text files to ``path``; return (key, json) rows."""
    view.select(feed_json_column(view).alias("json")).write.mode("errorifexists").text(path)
    written = view.sparkSession.read.text(path)
    return written.select(
        F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
        F.col("value").alias("json"))
