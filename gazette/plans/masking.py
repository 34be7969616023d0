"""A copy of all tables for testing: names masked, no credential kept, and every request still ends as it did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.tokens import base64url, hmac_sha256, key_table
from gazette.plans.requests import audited_log
from gazette.sources.sinks import write_table

#: Table -> column with people's names.
NAMED = {"accounts": "username", "articles": "author", "reactions": "username", "vote_history": "username"}
TOKEN_HEADER = '{"alg":"HS256","typ":"JWT"}'


def _with_key(df: DataFrame, key: bytes, name: str) -> DataFrame:
    """``df`` with the padded keys in columns ``{name}_ipad`` and ``{name}_opad``, which no plan shows."""
    keys = key_table(df.sparkSession, key).toDF("__key_join", f"{name}_ipad", f"{name}_opad")
    return df.withColumn("__key_join", F.lit(0)).join(F.broadcast(keys), "__key_join").drop("__key_join")


def _alias(name: Column) -> Column:
    return F.lower(F.substring(F.hex(hmac_sha256(name, F.col("mask_ipad"), F.col("mask_opad"))), 1, 32))


def masked_log(raw_requests: DataFrame, key: bytes, masking_key: bytes, new_key: bytes) -> DataFrame:
    """The distinct log in which valid tokens name an alias and are signed with ``new_key``.

    An invalid header becomes ``Bearer x``, so it stays invalid; an anonymous one NULL.
    """
    log = _with_key(_with_key(audited_log(raw_requests, key), masking_key, "mask"), new_key, "sign")
    claims = F.to_json(F.struct(_alias(F.col("tok_username")).alias("utilisateur"), F.col("tok_role").alias("role"), F.col("tok_exp").alias("exp")),
                       {"ignoreNullFields": "false"})
    log = log.withColumn("unsigned", F.concat_ws(".", *[base64url(F.encode(part, "UTF-8")) for part in (F.lit(TOKEN_HEADER), claims)]))
    signature = base64url(hmac_sha256(F.col("unsigned"), F.col("sign_ipad"), F.col("sign_opad")))
    header = (F.when(F.col("tok_auth_state") == "valid", F.concat(F.lit("Bearer "), "unsigned", F.lit("."), signature))
              .when(F.col("tok_auth_state") == "invalid", "Bearer x"))
    return log.withColumn("auth_header", header).select(raw_requests.columns)


def masked_copy(tables: dict[str, DataFrame], key: bytes, masking_key: bytes, new_key: bytes, out_dir: str) -> DataFrame:
    """Write all six tables masked below ``out_dir`` and return the copied log.

    A name's alias is the same everywhere and can't be traced without ``masking_key``. Names inside texts stay. ``key`` checks
    the given tokens; ``new_key`` checks those of the copy.
    """
    for name, column in NAMED.items():
        copy = _with_key(tables[name], masking_key, "mask").withColumn(column, _alias(F.col(column)))
        if name == "accounts":
            copy = copy.withColumn("password_hash", F.lit(None).cast("string"))
        write_table(copy.select(tables[name].columns), f"{out_dir}/{name}")
    write_table(tables["id_counters"], f"{out_dir}/id_counters")
    return write_table(masked_log(tables["raw_requests"], key, masking_key, new_key), f"{out_dir}/raw_requests")
