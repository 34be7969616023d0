"""Decoding and auditing of the raw request log.

Every job here starts by collapsing repeated deliveries to one row per
``seq`` (a map-side-combined aggregation keyed on ``seq``), then derives
typed columns with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.requests import article_id_param, body_content, has_param, vote_from_flags
from gazette.functions.times import epoch_micros
from gazette.functions.tokens import with_token_columns
from gazette.operators.ordered import SeqBuckets, keyed_prefix, suffix_min_by_seq
from gazette.schemas import REQUEST_COLUMNS
from gazette.session import cut_lineage

RAW_COLUMNS = ["seq", "ts", "received_at", "method", "auth_header", "params", "body"]
SERVICE_METHODS = ["GET", "POST", "PUT", "PATCH", "DELETE"]


def distinct_log(raw_requests: DataFrame) -> DataFrame:
    """One row per ``seq``; repeated deliveries are identical copies."""
    return raw_requests.dropDuplicates(["seq"])


def _with_tokens(log: DataFrame, key) -> DataFrame:
    return with_token_columns(log, "auth_header", "ts", key)


def audited_log(raw_requests: DataFrame, key) -> DataFrame:
    """The distinct log with token columns ``tok_auth_state``, ``tok_username``, ..."""
    return _with_tokens(distinct_log(raw_requests), key)


def audit_tokens(raw_requests: DataFrame, key) -> DataFrame:
    """Per seq: ``anonymous``, ``invalid`` or ``valid``, and the claimed user, role and expiry."""
    return audited_log(raw_requests, key).select(
        "seq", F.col("tok_auth_state").alias("auth_state"), F.col("tok_username").alias("username"),
        F.col("tok_role").alias("role"), F.col("tok_exp").alias("exp"))


def decode_audited(audited: DataFrame) -> DataFrame:
    """Typed requests from an audited log (see :func:`decode_requests`)."""
    return audited.select(
        "seq", "ts", "method",
        F.col("tok_auth_state").alias("auth_state"),
        F.col("tok_username").alias("username"),
        F.col("tok_role").alias("role"),
        has_param(F.col("params"), "id").alias("has_id"),
        article_id_param(F.col("params")).alias("article_id"),
        has_param(F.col("params"), "like").alias("has_like"),
        has_param(F.col("params"), "dislike").alias("has_dislike"),
        body_content(F.col("body")).alias("content"),
    )


def decode_requests(raw_requests: DataFrame, key) -> DataFrame:
    """One typed request per seq: caller, method, target id, vote flags, posted content.

    Copies are dropped after decoding, so tokens and raw bodies are not shuffled.
    """
    return distinct_log(decode_audited(_with_tokens(raw_requests, key)).select(*REQUEST_COLUMNS))


def invalid_token_reasons(raw_requests: DataFrame, key) -> DataFrame:
    """Why each rejected token failed, as the first failing check."""
    return (audited_log(raw_requests, key).where(F.col("tok_auth_state") == "invalid")
            .select("seq", F.col("tok_reason").alias("reason")))


def _valid(raw_requests: DataFrame, key) -> DataFrame:
    return audited_log(raw_requests, key).where(F.col("tok_auth_state") == "valid")


def token_sessions(raw_requests: DataFrame, key) -> DataFrame:
    """Each distinct valid token as a session; only its SHA-256 is shown."""
    return (_valid(raw_requests, key)
            .withColumn("token_sha256", F.sha2(F.encode("tok_token", "UTF-8"), 256))
            .groupBy("token_sha256").agg(
                F.any_value("tok_username").alias("username"),
                F.any_value("tok_role").alias("role"),
                F.any_value("tok_exp").alias("exp"),
                F.count(F.lit(1)).alias("requests"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts")))


def unknown_token_users(raw_requests: DataFrame, accounts: DataFrame, key) -> DataFrame:
    """Names in valid tokens with no account of exactly that name, and their use."""
    valid = _valid(raw_requests, key).select("seq", "ts", F.col("tok_username").alias("username"))
    use = valid.groupBy("username").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return use.join(accounts.select("username"), "username", "left_anti")


def stale_token_roles(raw_requests: DataFrame, accounts: DataFrame, key) -> DataFrame:
    """Valid requests whose token role differs from the account's current role."""
    valid = _valid(raw_requests, key).select(
        "seq", F.col("tok_username").alias("username"), F.col("tok_role").alias("token_role"))
    joined = valid.join(accounts.select("username", F.col("role").alias("account_role")), "username")
    return (joined.where(~F.col("token_role").eqNullSafe(F.col("account_role")))
            .select("seq", "username", "token_role", "account_role"))


def resolve_roles(raw_requests: DataFrame, accounts: DataFrame, key) -> DataFrame:
    """Every name of a valid token with its account's current role, or unknown."""
    names = (_valid(raw_requests, key).where(F.col("tok_username").isNotNull())
             .select(F.col("tok_username").alias("username")).distinct())
    acc = accounts.select("username", F.col("role").alias("account_role"), F.lit(True).alias("known"))
    return (names.join(acc, "username", "left")
            .select("username", F.coalesce("known", F.lit(False)).alias("known"), "account_role"))


def redacted_log(raw_requests: DataFrame, key) -> DataFrame:
    """The distinct log with the Authorization header replaced by the verified identity."""
    return audited_log(raw_requests, key).select(
        "seq", "ts", "received_at", "method",
        F.col("tok_auth_state").alias("auth_state"), F.col("tok_username").alias("username"),
        F.col("tok_role").alias("role"), "params", "body")


def decode_votes(requests: DataFrame) -> DataFrame:
    """Vote requests (method exactly PATCH) with their vote, or NULL when flags are invalid."""
    vote = vote_from_flags(F.col("has_like"), F.col("has_dislike"))
    return (requests.where(F.col("method") == "PATCH")
            .select("seq", vote.alias("vote"), vote.isNotNull().alias("flags_valid")))


def validate_content(requests: DataFrame) -> DataFrame:
    """Content rules: a create needs non-NULL content, an edit also rejects ''."""
    ok = F.when(F.col("method") == "POST", F.col("content").isNotNull()) \
        .otherwise(F.col("content").isNotNull() & (F.col("content") != ""))
    return requests.where(F.col("method").isin("POST", "PUT")).select("seq", "method", ok.alias("content_ok"))


def checked_log(audited: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """An audited log with ``issues``: the sorted names of the input rules that each request breaks (may be empty)."""
    has_id, has_like, has_dislike = (has_param(F.col("params"), name) for name in ("id", "like", "dislike"))
    delay_us = epoch_micros(F.col("received_at")) - epoch_micros(F.col("ts"))
    rules = [
        F.when(~F.col("method").isin(*SERVICE_METHODS), F.lit("method")),
        F.when(F.col("tok_auth_state") == "invalid", F.lit("auth")),
        F.when(F.col("params").isNull(), F.lit("params")),
        F.when(has_id & article_id_param(F.col("params")).isNull(), F.lit("id")),
        F.when((F.col("method") == "PATCH") & (has_like == has_dislike), F.lit("flags")),
        F.when(F.col("method").isin("POST", "PUT") & body_content(F.col("body")).isNull(), F.lit("content")),
        F.when(delay_us > F.lit(int(late_after_seconds * 1_000_000)), F.lit("late")),
    ]
    return audited.select(*RAW_COLUMNS, F.array_sort(F.array_compact(F.array(*rules))).alias("issues"))


def late_arrivals(raw_requests: DataFrame) -> DataFrame:
    """Distinct log rows with a later-seq row that arrived strictly earlier.

    ``overtaken_by`` counts the distinct larger seqs received strictly
    earlier. Rows that neither overtake nor are overtaken drop out first, so an
    orderly log costs little however long it is.
    """
    log = distinct_log(raw_requests).select(
        "seq", (-F.col("seq")).alias("back"), "ts", "received_at", epoch_micros(F.col("received_at")).alias("arrival"))
    log = cut_lineage(log, "arrivals")
    marked = suffix_min_by_seq(log, "seq", "arrival", "next_arrival")
    marked = suffix_min_by_seq(marked.withColumn("earlier", -F.col("arrival")), "back", "earlier", "last_arrival")
    moved = cut_lineage(marked.where("next_arrival < arrival or -last_arrival > arrival").select(log.columns), "out-of-order")
    return (moved.join(_count_overtakers(moved), "seq")
            .select("seq", "ts", "received_at",
                    ((F.col("arrival") - epoch_micros(F.col("ts"))) / 1e6).alias("delay_seconds"), "overtaken_by"))


def _count_overtakers(moved: DataFrame) -> DataFrame:
    """(seq, overtaken_by) for each row that rows with a larger seq and an earlier ``arrival`` overtook.

    Of two arrivals the earlier one has a 0 where the other has a 1 at the highest bit in which
    they differ. So each row appears once for each bit, grouped with those that agree in the
    bits above it, and running counts of the 0 rows by descending seq give the
    overtakers of each 1 row. Work grows with the rows, not with the pairs.
    """
    first, last = moved.agg(F.min("arrival"), F.max("arrival")).first()
    bits = (last - first).bit_length() if first is not None else 0
    placed = (moved.select("seq", "back", (F.col("arrival") - F.lit(first or 0)).alias("at"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(bits, 1) - 1))).alias("bit"))
              .select("seq", "back", "bit", F.expr("shiftright(at, bit + 1)").alias("above"),
                      F.expr("shiftright(at, bit) & 1").alias("one")))
    counted = keyed_prefix(placed, ["bit", "above"], "back", SeqBuckets.of(moved, "back"),
                           sums={"overtakers": 1 - F.col("one")})
    return (counted.where("one = 1").groupBy("seq").agg(F.sum("overtakers").cast("bigint").alias("overtaken_by"))
            .where("overtaken_by > 0"))


def dedupe_request_log(raw_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per seq, quarantined rows of seqs whose copies differ).

    Maps cannot be grouped, so each copy is compared through its sorted map
    entries; a seq is clean when the smallest and largest copy agree.
    """
    keyed = raw_requests.withColumn("param_entries", F.array_sort(F.map_entries("params")))
    row = F.struct("ts", "received_at", "method", "auth_header", "param_entries", "body")
    per_seq = keyed.groupBy("seq").agg(F.min(row).alias("lo"), F.max(row).alias("hi"),
                                       F.first("params").alias("params"))
    clean = (per_seq.where(F.col("lo").eqNullSafe(F.col("hi")))
             .select("seq", "lo.ts", "lo.received_at", "lo.method", "lo.auth_header", "params", "lo.body"))
    bad_seqs = per_seq.where(~F.col("lo").eqNullSafe(F.col("hi"))).select("seq")
    quarantine = raw_requests.join(bad_seqs, "seq", "left_semi")
    return clean.select(*RAW_COLUMNS), quarantine.select(*RAW_COLUMNS)


# ---- reference SQL (DuckDB dialect) ----

DEDUPE_REQUEST_LOG_SQL = """
SELECT DISTINCT ON (seq) seq, ts, received_at, method, auth_header, params, body
FROM raw_requests ORDER BY seq
"""

DECODE_VOTES_SQL = """
WITH r AS (SELECT DISTINCT seq, method,
                  coalesce(map_contains(params, 'like'), false) AS l,
                  coalesce(map_contains(params, 'dislike'), false) AS d
           FROM raw_requests)
SELECT seq, CASE WHEN l AND NOT d THEN 1 WHEN d AND NOT l THEN -1 END AS vote, l <> d AS flags_valid
FROM r WHERE method = 'PATCH'
"""
