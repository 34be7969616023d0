"""Bearer-token checks as column expressions.

A request is ``anonymous`` when its Authorization header is missing or
blank. Otherwise the token is the first ``Bearer<one white space><non-space
run>`` in the trimmed header and the request is ``valid`` only when the
token has exactly three '.'-separated segments, the third is the unpadded
base64url HMAC-SHA256 of the first two as sent, and the second decodes
(base64url) to a JSON object whose numeric ``exp`` is not below the
request's epoch second. Everything else is ``invalid``.

Everything, HMAC included, is a built-in Spark expression. Spark has no
``hmac`` function, so the signature is the textbook construction from two
``sha2`` calls over the padded inner and outer keys; those come from a
one-row broadcast table, so the key never appears in a query plan, an
``explain`` or an event log.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.text import strip_space
from gazette.functions.times import epoch_second

KEY_CONF = "spark.gazette.token.key"
KEY_ENV = "GAZETTE_TOKEN_KEY"

BEARER_PATTERN = r"Bearer\s(\S+)"
BASE64URL_PATTERN = r"^[A-Za-z0-9_-]*$"
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def signing_key(spark: SparkSession) -> bytes:
    """The HMAC key from the session setting or the deployment environment.

    Never read from the data. Raises when neither is configured.
    """
    key = spark.conf.get(KEY_CONF, None) or os.environ.get(KEY_ENV)
    if not key:
        raise RuntimeError(f"set the token signing key in {KEY_CONF} or ${KEY_ENV}")
    return key.encode("utf-8")


def key_table(spark: SparkSession, key: bytes | str) -> DataFrame:
    """A one-row table holding the HMAC-SHA256 inner and outer padded keys.

    Joined to the log with a broadcast join on a constant column, so the
    signature is computed by built-in ``sha2`` in generated code while the
    key stays out of every plan string (a local table's rows are never
    printed by ``explain`` or written to the event log).
    """
    secret = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(secret) > 64:
        secret = hashlib.sha256(secret).digest()
    block = secret.ljust(64, b"\0")
    inner = bytearray(b ^ 0x36 for b in block)
    outer = bytearray(b ^ 0x5C for b in block)
    return spark.createDataFrame([(0, inner, outer)], "__key_join INT, __ipad BINARY, __opad BINARY")


def hmac_sha256(message: Column, ipad: Column, opad: Column) -> Column:
    """HMAC-SHA256(key, UTF-8 ``message``), from the padded keys."""
    inner = F.unhex(F.sha2(F.concat(ipad, F.encode(message, "UTF-8")), 256))
    return F.unhex(F.sha2(F.concat(opad, inner), 256))


def base64url(data: Column) -> Column:
    """Unpadded base64url of bytes, without the line breaks that Spark may put into long values."""
    return F.translate(F.base64(data), "+/=\r\n", "-_")


def base64url_decode(segment: Column) -> Column:
    """Bytes of an unpadded base64url segment; NULL when it is not one."""
    ok = segment.rlike(BASE64URL_PATTERN) & (F.length(segment) % 4 != 1)
    return F.when(ok, F.try_to_binary(F.translate(segment, "-_", "+/"), F.lit("base64")))


def _json_type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def with_token_columns(df: DataFrame, header_col: str, ts_col: str, key: bytes | str,
                       prefix: str = "tok_") -> DataFrame:
    """Add columns describing each request's token.

    Adds ``{prefix}auth_state``, ``username``, ``role``, ``exp``, ``token``
    and ``reason`` (the first failed check of an invalid token:
    ``no_bearer``, ``malformed``, ``bad_signature``, ``no_exp``,
    ``expired``).

    The work is staged: parsing (including the single JSON parse of the
    claims) happens before the key join, so later filters that the
    optimizer pushes down refer to the parsed columns instead of copying
    the parse into every filter.
    """
    header = strip_space(F.col(header_col))
    anonymous = header.isNull() | (header == "")
    token = F.regexp_extract(header, BEARER_PATTERN, 1)
    parsed = df.select(
        "*",
        anonymous.alias("__anon"),
        F.when(~anonymous & (token != ""), token).alias("__token"),
    ).select(
        "*",
        F.split(F.col("__token"), r"\.", -1).alias("__parts"),
    ).select(
        "*",
        (F.size("__parts") == 3).alias("__three"),
        base64url_decode(F.get(F.col("__parts"), 1)).alias("__payload"),
    ).select(
        "*",
        F.try_parse_json(F.when(F.col("__three"), F.col("__payload").cast("string"))).alias("__claims"),
    )
    three = F.col("__three")
    keyed = parsed.withColumn("__key_join", F.lit(0)).join(
        F.broadcast(key_table(df.sparkSession, key)), "__key_join")
    expected = base64url(hmac_sha256(
        F.concat_ws(".", F.get(F.col("__parts"), 0), F.get(F.col("__parts"), 1)), F.col("__ipad"), F.col("__opad")))
    signed = keyed.select(
        "*",
        F.when(three, expected == F.get(F.col("__parts"), 2)).alias("__signed"),
        F.schema_of_variant("__claims").alias("__claims_type"),
        _json_type(F.col("__claims"), "$.exp").alias("__exp_type"),
        F.try_variant_get("__claims", "$.exp", "double").alias("__exp_value"),
        _json_type(F.col("__claims"), "$.utilisateur").alias("__user_type"),
        _json_type(F.col("__claims"), "$.role").alias("__role_type"),
        F.try_variant_get("__claims", "$.utilisateur", "string").alias("__user"),
        F.try_variant_get("__claims", "$.role", "string").alias("__role"),
        F.try_variant_get("__claims", "$.exp", "bigint").alias("__exp"),
    )
    exp_type = F.col("__exp_type")
    exp_is_number = exp_type.isin(*NUMBER_TYPES) | exp_type.startswith("DECIMAL")
    reason = (F.when(F.col("__anon"), F.lit(None))
              .when(F.col("__token").isNull(), "no_bearer")
              .when(~three | F.col("__payload").isNull() | F.col("__claims").isNull()
                    | ~F.col("__claims_type").startswith("OBJECT"), "malformed")
              .when(~F.coalesce(F.col("__signed"), F.lit(False)), "bad_signature")
              .when(~F.coalesce(exp_is_number, F.lit(False)), "no_exp")
              .when(~(F.col("__exp_value") >= epoch_second(F.col(ts_col)).cast("double")), "expired"))
    staged = signed.select("*", reason.alias(f"{prefix}reason"))
    valid = ~F.col("__anon") & F.col(f"{prefix}reason").isNull()
    out = staged.select(
        *df.columns,
        F.when(F.col("__anon"), "anonymous").when(valid, "valid").otherwise("invalid").alias(f"{prefix}auth_state"),
        F.when(valid & (F.col("__user_type") == "STRING"), F.col("__user")).alias(f"{prefix}username"),
        F.when(valid & (F.col("__role_type") == "STRING"), F.col("__role")).alias(f"{prefix}role"),
        F.when(valid, F.col("__exp")).alias(f"{prefix}exp"),
        F.col("__token").alias(f"{prefix}token"),
        F.col(f"{prefix}reason"),
    )
    return out
