"""Groups of articles with almost the same text, by MinHash locality-sensitive hashing.

Words are maximal non-space runs of the NFC, lower-cased content; an article's shingles
are its distinct 5-word sequences as 64-bit hashes, or its whole text if it has fewer words.
Articles with equal shingles are one node. Nodes whose MinHash signatures
agree in a whole band share a bucket, where each is compared with the bucket's smallest and
largest id first, which joins most groups of copies. Those that then still share a bucket with an
article of another group are compared through their rarest shingles. Links are confirmed on the exact Jaccard similarity. All steps are built-in
expressions; only NFC normalisation runs in a pandas UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.functions.text import nfc
from gazette.operators.graph import connected_components
from gazette.session import cut_lineage

SHINGLE_WORDS = 5
BANDS = 10
ROWS_PER_BAND = 4
MIN_JACCARD = 0.7


def shingle_sets(articles: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(article_id, shingles): distinct hashed ``width``-word shingles; none for an article without words."""
    # Declared non-deterministic only so the optimizer evaluates NFC once per row.
    normalize = nfc.asNondeterministic()
    words = articles.select(
        "article_id",
        F.filter(F.split(F.lower(normalize(F.coalesce("content", F.lit("")))), r"(?U)\s+"), lambda w: w != "").alias("words"))
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(F.col("words"), i + j) for j in range(width)]))
    return words.select("article_id", F.when(F.size("words") > 0, F.array_sort(F.array_distinct(shingles))).alias("shingles"))


def _size_class(size: Column) -> Column:
    """Sizes within two per cent of each other, by number."""
    return F.floor(F.log(size.cast("double")) / math.log(1.02)).cast("int")


def pairs_between_components(shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components that may share ``similarity`` of their union; no such pair is missing.

    ``shingles`` has a row (node, component, size, shingle) for each shingle of a node's set of ``size``.
    All sets are read in one order, rare shingles first. From the first one that two sets share, each must
    have as many left as the two need in common. So only the rarest shingles of a set are looked up, and what is left of
    the smaller set bounds the size of the larger one. Sizes are part of the join key: texts
    around one template do not meet there if each has enough words of its own.
    """
    shingles = cut_lineage(shingles, "shingles")
    shared = (shingles.groupBy("shingle").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("shingle", "times"))
    # Shingles of one component come before all others in the order, so they need not be counted.
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("times"), F.desc("shingle")))
    rare = cut_lineage(shingles.join(shared, "shingle").repartition("node").dropDuplicates(["node", "shingle"])
                       .select("node", "component", "size", "shingle", left.alias("left"))
                       .where(F.col("left") >= similarity * F.col("size") - 1e-6), "rare-shingles")
    # One side of each pair is outside the shingle's largest component, whose nodes thus never meet each other.
    largest = (rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n")).where("n > 1"))
    rare = rare.join(largest.select("shingle", "largest"), "shingle").withColumn("outside", F.col("component") != F.col("largest"))
    most = F.col("left") * ((1 + similarity) / similarity) - F.col("size") + 1e-6  # size of the larger set
    smaller = (rare.where(most >= F.col("size"))
               .withColumn("class", F.explode(F.sequence(_size_class(F.col("size")), _size_class(most))))
               .withColumn("other", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
               .select("shingle", "class", F.col("other").alias("outside"), *[F.col(c).alias(f"{c}_x") for c in ("node", "component", "size", "left")]))
    needed = similarity / (1 + similarity) * (F.col("size") + F.col("size_x")) - 1e-6
    return (smaller.join(rare.withColumn("class", _size_class(F.col("size"))), ["shingle", "class", "outside"])
            .where((F.col("component") != F.col("component_x")) & (F.col("size_x") <= F.col("size")) & (F.least("left", "left_x") >= needed))
            .select(F.least("node", "node_x").alias("a"), F.greatest("node", "node_x").alias("b")).distinct())


def near_copy_groups(articles: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND,
                     min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Per article: group_id, the smallest article id of its group, and group_size."""
    sets = cut_lineage(shingle_sets(articles).withColumn("digest", F.sha2(F.array_join("shingles", ","), 256)), "shingles")
    nodes = cut_lineage(sets.where("digest is not null").groupBy("digest").agg(
        F.min("article_id").alias("node"), F.min_by("shingles", "article_id").alias("shingles")), "texts")
    # MinHash: one row per (text, shingle), one hash column per seed, grouped min (all generated code).
    k = bands * rows
    hashed = nodes.select("node", F.explode("shingles").alias("h")).select(
        "node", *[F.xxhash64(F.lit(s), "h").alias(f"m{s}") for s in range(k)])
    signatures = hashed.groupBy("node").agg(F.array(*[F.min(f"m{s}") for s in range(k)]).alias("sig"))
    keys = cut_lineage(signatures.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))).alias("bucket")), "bands")
    ends = cut_lineage(keys.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high"), "buckets")
    asked = (keys.join(ends, "bucket").select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    alike = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(nodes.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
                .join(nodes.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
                .where(alike >= min_jaccard).select("a", "b"))

    found = cut_lineage(connected_components(confirmed(asked)), "components")
    rest = cut_lineage(keys.join(ends, "bucket").where("node != low and node != high").join(found, "node", "left")
                       .select("bucket", "node", F.coalesce("component", "node").alias("component")), "placed")
    apart = rest.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    rest = cut_lineage(rest.join(apart, "bucket", "left_semi").select("node", "component").distinct(), "apart")
    if not rest.isEmpty():
        shingles = nodes.join(rest, "node").select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
        links = confirmed(pairs_between_components(shingles, min_jaccard))
        found = connected_components(links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    groups = cut_lineage(nodes.select("digest", "node").join(found, "node", "left")
                         .select("digest", F.coalesce("component", "node").alias("group_id")), "text-groups")
    placed = cut_lineage(sets.select("article_id", "digest").join(groups, "digest", "left")
                         .select("article_id", F.coalesce("group_id", "article_id").alias("group_id")), "groups")
    sizes = cut_lineage(placed.groupBy("group_id").agg(F.count("*").alias("group_size")), "group-sizes")
    return placed.join(sizes, "group_id").select("article_id", "group_id", "group_size")
