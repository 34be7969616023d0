"""Explicit schemas of the service's tables and of the derived tables."""

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("password_hash", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
    T.StructField("author", T.StringType()),
])

REACTIONS = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("vote", T.IntegerType()),
])

VOTE_HISTORY = T.StructType([
    T.StructField("vote_id", T.LongType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("voted_at", T.TimestampNTZType()),
])

RAW_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("auth_header", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.StringType()),
])

ID_COUNTERS = T.StructType([
    T.StructField("counter", T.StringType()),
    T.StructField("last_value", T.LongType()),
])

# One decoded request per seq.
REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("auth_state", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("has_id", T.BooleanType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("has_like", T.BooleanType()),
    T.StructField("has_dislike", T.BooleanType()),
    T.StructField("content", T.StringType()),
])

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("article_id", T.LongType()),
])

TABLE_SCHEMAS = {
    "accounts": ACCOUNTS,
    "articles": ARTICLES,
    "reactions": REACTIONS,
    "vote_history": VOTE_HISTORY,
    "raw_requests": RAW_REQUESTS,
    "id_counters": ID_COUNTERS,
}

ARTICLE_COLUMNS = [f.name for f in ARTICLES.fields]
REACTION_COLUMNS = [f.name for f in REACTIONS.fields]
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]
