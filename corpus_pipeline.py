"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept and returns the same columns, the last one
the places of the documents' tokens. Stages are written between each other, so
a lost executor repeats one stage at most.

Rows with a NULL or empty text go in the first stage, rows that repeat a doc_id in the second. Rows without a
doc_id are documents of their own. Further columns stay as they are, and an empty table gives no sequences.
The mix lasts as the number of times a document is packed; sequences are put together by length, not in the order of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.jobs import read, tokenizer_file
from gazette.llm.near_dedup import near_duplicates
from gazette.llm.packing import pack
from gazette.llm.quality_rules import judge_quality
from gazette.llm.source_mixing import mix_sources
from gazette.llm.suffix_dedup import remove_repeats
from gazette.session import cut_lineage


def _key(docs: DataFrame) -> Column:
    """The document a row belongs to: its doc_id or, without one, a number above all ids made from its text."""
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept. Rows with one doc_id stay together if one of them does."""
    good = judge_quality(docs.select(_key(docs).alias("doc_id"), "text")).where("kept").select("doc_id")
    return docs.join(good, _key(docs) == good["doc_id"], "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each document."""
    first = near_duplicates(docs.select(_key(docs).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_document"))
    kept = docs.withColumn("_document", _key(docs)).join(first.hint("merge"), "_document", "left_semi")
    # Rows of a document already lie together, so texts move once.
    return (kept.withColumn("_unnamed", F.when(F.col("doc_id").isNull(), F.col("text")))
            .dropDuplicates(["_document", "_unnamed"]).select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that occur more than once; documents of which nothing is left go."""
    rest = remove_repeats(docs, as_text=True).where("n_removed = 0 or length(rest) > 0")
    changed = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return rest.select([changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources repeatedly."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
