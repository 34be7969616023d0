"""Corpus jobs: each takes a session and the folder of the corpus tables and covers a whole table.

``documents`` (doc_id, text, lang, source), their ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding) lie there as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def fold(folds: int) -> Column:
    """A stable fold 0..folds-1 for each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one fold in seven is held out of training."""
    from gazette.llm.lm_scoring import score_texts

    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(7) == 2
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    from gazette.llm.quality_rules import judge_quality

    return judge_quality(read(spark, tables_dir, "documents"))


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    from gazette.llm.packing import pack

    return pack(read(spark, tables_dir, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of two words."""
    from gazette.llm.near_dedup import near_duplicates as components

    return components(read(spark, tables_dir, "documents"), width=2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur twice in the corpus."""
    from gazette.llm.suffix_dedup import remove_repeats

    kept = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of training."""
    from gazette.llm.language_id import name_languages

    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    return name_languages(docs, ~held_out).withColumn("held_out", held_out)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    from gazette.llm.vector_search import top_k

    return top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as a stream in which small sources are repeated up to four times."""
    from gazette.llm.source_mixing import mix_sources as mixed

    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).drop("text")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    from gazette.llm.html_text import extract_text

    return extract_text(read(spark, tables_dir, "pages"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    from gazette.llm.license_scan import scan_licenses

    return scan_licenses(read(spark, tables_dir, "documents"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes in every order of the filters, for each language."""
    from gazette.llm.filter_audit import audit_filters

    return audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
