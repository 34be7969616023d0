"""Connected components of graphs too large for one machine.

Each round links every node's larger neighbours to its smallest one (large star), then a
node's smaller neighbours to the smallest of them (small star). Components keep their
links, edges never multiply, and long chains shrink to stars in a number of rounds
that grows with the logarithm of their length. Every step is a grouped ``min``,
combined before the shuffle, and one join to its written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.views import DISLIKE, LIKE
from gazette.session import cut_lineage


def _edges(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour at most, which itself has none."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that an edge (a, b) links to another; component is its smallest node."""
    links = cut_lineage(edges.where(F.col(a) != F.col(b)).select(*_edges(a, b)).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "large-star")
        large = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = cut_lineage(large.unionByName(smallest.where("m < u").select("u", F.col("m").alias("v"))).distinct(), "large-star")
        smallest = cut_lineage(large.groupBy("u").agg(F.min("v").alias("m")), "small-star")
        small = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def voter_graph_components(articles: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per article: the smallest article id in its component and the component's size.

    Articles that share a voter are linked; each voter links their articles to the smallest one.
    """
    votes = cut_lineage(reactions.where(F.col("vote").isin(LIKE, DISLIKE)).select("article_id", "username").distinct()
                        .join(articles.select("article_id"), "article_id", "left_semi"), "votes")
    first = cut_lineage(votes.groupBy("username").agg(F.min("article_id").alias("first")), "voters")
    found = connected_components(votes.join(first, "username"), "article_id", "first")
    labels = cut_lineage(articles.select("article_id").join(found, F.col("article_id") == F.col("node"), "left")
                         .select("article_id", F.coalesce("component", "article_id").alias("component")), "labels")
    sizes = cut_lineage(labels.groupBy("component").agg(F.count("*").alias("component_size")), "sizes")
    return labels.join(sizes, "component").select("article_id", "component", "component_size")
