"""Erasing people from all stored tables and the request log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import nfc, strip_space
from gazette.functions.tokens import BEARER_PATTERN, base64url_decode
from gazette.session import cut_lineage
from gazette.sources.sinks import write_table

#: Table -> (column with the person's name, name of its count in the report).
PEOPLE = {"accounts": ("username", "accounts"), "articles": ("author", "articles"), "reactions": ("username", "reactions"),
          "vote_history": ("username", "votes"), "raw_requests": ("caller", "requests")}


def named_caller(auth_header: Column) -> Column:
    """The name that a request gives, proven or not: in its Bearer token's claims or its Basic credentials."""
    header = strip_space(auth_header)
    claims = F.try_parse_json(base64url_decode(F.get(F.split(F.regexp_extract(header, BEARER_PATTERN, 1), r"\.", -1), F.lit(1))).cast("string"))
    named = F.schema_of_variant(claims).startswith("OBJECT") & (F.schema_of_variant(F.try_variant_get(claims, "$.utilisateur", "variant")) == "STRING")
    basic = F.try_to_binary(F.when(header.startswith("Basic "), F.substring(header, F.lit(7), F.length(header))), F.lit("base64")).cast("string")
    return F.coalesce(F.when(named, F.try_variant_get(claims, "$.utilisateur", "string")), F.substring_index(basic, ":", 1))


def erase_users(tables: dict[str, DataFrame], out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Write all tables of ``PEOPLE`` without the rows of the people to erase; report how many rows were theirs.

    ``names``: whom to erase; by default everyone whose name is in no account. Names compare in Unicode NFC and lower case. Requests
    count once however often they were delivered. Rows without a name stay, and so do other people's votes on erased articles.
    Names are normalised once each, not once a row.
    """
    tables = {**tables, "raw_requests": tables["raw_requests"].withColumn("caller", named_caller(F.col("auth_header")))}
    tables["raw_requests"] = cut_lineage(tables["raw_requests"], "callers")
    found = {}
    for name, (column, _) in PEOPLE.items():
        rows = F.count_distinct("seq") if name == "raw_requests" else F.count("*")
        found[name] = tables[name].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("written")).agg(rows.alias("rows"))
    counts = reduce(DataFrame.unionByName, [df.select("written", F.lit(PEOPLE[name][1]).alias("kind"), "rows") for name, df in found.items()])
    counts = cut_lineage(counts, "name-counts")
    people = cut_lineage(counts.select("written").distinct().select("written", F.lower(nfc("written")).alias("username")), "names")
    if names is None:
        known = counts.where("kind = 'accounts'").join(people, "written").select("username").distinct()
        erased = people.join(known, "username", "left_anti")
    else:
        asked = people.sparkSession.createDataFrame([(n,) for n in names], "name STRING").select(F.lower(nfc("name")).alias("username")).distinct()
        erased = people.join(asked, "username", "left_semi")
    erased = cut_lineage(erased, "erased-names")
    for name, (column, _) in PEOPLE.items():
        rest = tables[name].join(erased.select(F.col("written").alias(column)), column, "left_anti")
        write_table(rest.select([c for c in tables[name].columns if c != "caller"]), f"{out_dir}/{name}")
    return counts.join(erased, "written").groupBy("username").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("rows")).otherwise(0)).alias(kind) for _, kind in PEOPLE.values()])
