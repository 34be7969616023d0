"""Replay of the request log as set operations.

Requests depend on earlier ones, yet three facts make the log set-based: a
create needs no existing row, an article's author never changes, and ids
are never reused. So:

1. Accepted creates are numbered by ``seq`` above the high-water mark.
2. Each article (given or created) gets a lifetime ``(born_seq, died_seq)``;
   ``died_seq`` is the first accepted delete after its birth.
3. A request sees its target live when ``born < seq <= died``; with that, and
   the live-article count for the one rule that needs it, every request's
   outcome is a single ``CASE`` chain.
4. Final tables, receipts and histories follow from the accepted requests
   with joins, ``max_by`` aggregates and bucketed running aggregates.

The decoded log and the judged log are each materialised once in the shared
checkpoint folder because several branches read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.requests import vote_from_flags
from gazette.functions.times import whole_second
from gazette.operators.ordered import SeqBuckets, dense_rank_by, keyed_prefix
from gazette.schemas import ARTICLE_COLUMNS, REACTION_COLUMNS
from gazette.session import cut_lineage

STATUS = {
    "ok": 200, "created": 201, "updated": 200, "voted": 200, "deleted": 200,
    "bad_request": 400, "unauthorized": 401, "invalid_token": 401, "not_found": 404,
    "unsupported": 501, "ignored": None,
}
WRITES = ("created", "updated", "voted")
MIN_LONG = -(2 ** 63)


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


def status_of(outcome: Column) -> Column:
    """HTTP status of an outcome; NULL for ``ignored``."""
    expr = None
    for name, code in STATUS.items():
        if code is None:
            continue
        expr = (F.when(outcome == name, F.lit(code)) if expr is None else expr.when(outcome == name, F.lit(code)))
    return expr.cast("int")


@dataclass
class Replay:
    """A judged log and everything derived from it."""

    judged: DataFrame      # one row per seq: request columns, vote, outcome, status, target columns
    lifetimes: DataFrame   # article_id, published_at, content, author, born_seq, died_seq
    articles: DataFrame    # the given articles
    reactions: DataFrame | None
    high_water: int
    buckets: SeqBuckets

    # ---- outcomes -------------------------------------------------------
    def outcomes(self) -> DataFrame:
        return self.judged.select("seq", "outcome", "status", F.col("target_id").alias("article_id"))

    def created_count(self) -> int:
        return self.judged.where(F.col("outcome") == "created").count()

    def new_high_water(self) -> int:
        return self.high_water + self.created_count()

    # ---- tables after the log --------------------------------------------
    def final_articles(self) -> DataFrame:
        return self.compared_articles().select(*ARTICLE_COLUMNS)

    def compared_articles(self) -> DataFrame:
        """The articles after the log, with ``change``: added, changed (another text than given) or kept."""
        edits = (self.judged.where(F.col("outcome") == "updated")
                 .groupBy(F.col("target_id").alias("article_id"))
                 .agg(F.max_by("content", "seq").alias("new_content")))
        live = self.lifetimes.where(F.col("died_seq").isNull())
        text = F.coalesce("new_content", "content")
        change = (F.when(F.col("born_seq").isNotNull(), "added")
                  .when(~text.eqNullSafe(F.col("content")), "changed").otherwise("kept"))
        return (live.join(edits, "article_id", "left")
                .select("article_id", "published_at", text.alias("content"), "author", change.alias("change")))

    def accepted_votes(self) -> DataFrame:
        return self.judged.where(F.col("outcome") == "voted").select(
            "seq", "ts", F.col("target_id").alias("article_id"), "username", "vote")

    def final_reactions(self) -> DataFrame:
        return self.compared_reactions().select(*REACTION_COLUMNS)

    def compared_reactions(self) -> DataFrame:
        """The reactions after the log, with the request that last set each row and how it compares with the given ones.

        ``set_seq`` is NULL for rows that no request touched. ``change``: added, changed (another vote than given) or kept.
        """
        # Pairs are keyed NULL-free (name with NULL as '', plus an is-NULL flag)
        # so every aggregate and join below shares one partitioning, and the
        # touched pairs (read three times) are written once.
        pair = ["article_id", "__u", "__un"]

        def keyed(df: DataFrame) -> DataFrame:
            return df.select("*", F.coalesce(F.col("username"), F.lit("")).alias("__u"),
                             F.col("username").isNull().alias("__un"))

        votes = keyed(self.accepted_votes())
        reactions = keyed(self.reactions)
        last = votes.groupBy(*pair).agg(F.max_by("vote", "seq").alias("last_vote"), F.max("seq").alias("set_seq"))
        given = reactions.groupBy(*pair).agg(F.count(F.lit(1)).alias("given_rows"), F.min("vote").alias("given_vote"))
        touched = cut_lineage(last.join(given, pair, "left").select(
            *pair, "last_vote", "set_seq", "given_vote", F.coalesce("given_rows", F.lit(0)).alias("given_rows")), "touched-pairs")
        replaced = touched.where(F.col("given_rows") <= 1)
        multi = touched.where(F.col("given_rows") >= 2)
        keep = reactions.join(replaced.select(*pair), pair, "left_anti")
        singles = replaced.select(
            "article_id", F.when(~F.col("__un"), F.col("__u")).alias("username"), F.col("last_vote").alias("vote"), "set_seq",
            F.when(F.col("given_rows") == 0, "added").when(~F.col("last_vote").eqNullSafe(F.col("given_vote")), "changed")
            .otherwise("kept").alias("change"))
        added = votes.join(multi.select(*pair), pair, "left_semi")
        return (keep.select(*REACTION_COLUMNS, F.lit(None).cast("bigint").alias("set_seq"), F.lit("kept").alias("change")).unionByName(singles)
                .unionByName(added.select(*REACTION_COLUMNS, F.col("seq").alias("set_seq"), F.lit("added").alias("change"))))

    # ---- per-request histories --------------------------------------------
    def vote_changes(self) -> DataFrame:
        """Each accepted vote with the pair's rows and vote just before it."""
        votes = self.accepted_votes()
        given = self.reactions.groupBy("article_id", "username").agg(
            F.count(F.lit(1)).alias("given_rows"), F.any_value("vote").alias("given_vote"))
        v = votes.alias("v").join(
            given.alias("g"),
            (F.col("v.article_id") == F.col("g.article_id")) & F.col("v.username").eqNullSafe(F.col("g.username")),
            "left").select("v.*", F.coalesce("g.given_rows", F.lit(0)).alias("given_rows"), "g.given_vote")
        v = keyed_prefix(v, ["article_id", "username"], "seq", self.buckets,
                         sums={"earlier_votes": F.lit(1).cast("bigint")},
                         lasts={"earlier_vote": F.col("vote")}, inclusive=False)
        prior_rows = (F.when(F.col("given_rows") >= 2, F.col("given_rows") + F.col("earlier_votes"))
                      .when(F.col("earlier_votes") > 0, F.lit(1))
                      .otherwise(F.col("given_rows"))).cast("bigint")
        previous = F.when(prior_rows == 1, F.coalesce(F.when(F.col("earlier_votes") > 0, F.col("earlier_vote")),
                                                     F.col("given_vote")))
        return v.select("seq", "ts", "article_id", "username", prior_rows.alias("prior_rows"),
                        previous.cast("int").alias("previous_vote"), F.col("vote").alias("new_vote"))

    def receipts(self) -> DataFrame:
        """After each create, edit or vote: the article and its counts."""
        writes = self.judged.where(F.col("outcome").isin(*WRITES)).select(
            "seq", "outcome", F.col("target_id").alias("article_id"),
            F.when(F.col("outcome") == "updated", F.col("content")).alias("edit_content"))
        # Vote changes run their own ordered pass; written once, they are not
        # recomputed by both reads of the running counts below.
        changes = cut_lineage(self.vote_changes().select("seq", "prior_rows", "previous_vote", "new_vote"),
                              "vote-changes")
        like = F.when(F.col("new_vote") == 1, 1).otherwise(0) - \
            F.when((F.col("prior_rows") == 1) & (F.col("previous_vote") == 1), 1).otherwise(0)
        dislike = F.when(F.col("new_vote") == -1, 1).otherwise(0) - \
            F.when((F.col("prior_rows") == 1) & (F.col("previous_vote") == -1), 1).otherwise(0)
        deltas = changes.select("seq", like.alias("d_like"), dislike.alias("d_dislike"))
        ev = writes.join(deltas, "seq", "left").select(
            "*", F.coalesce("d_like", F.lit(0)).alias("dl"), F.coalesce("d_dislike", F.lit(0)).alias("dd"))
        ev = keyed_prefix(ev.drop("d_like", "d_dislike"), ["article_id"], "seq", self.buckets,
                          sums={"run_likes": F.col("dl"), "run_dislikes": F.col("dd")},
                          lasts={"cur_edit": F.col("edit_content")})
        base = self.reactions.where(F.col("vote").isin(1, -1)).groupBy("article_id").agg(
            F.count_if(F.col("vote") == 1).alias("base_likes"),
            F.count_if(F.col("vote") == -1).alias("base_dislikes"))
        art = self.lifetimes.select("article_id", "published_at", F.col("content").alias("born_content"), "author")
        # One join between written tables, which Spark splits where an article has very many writes.
        known = cut_lineage(art.join(base, "article_id", "left"), "articles-with-counts")
        out = cut_lineage(ev, "running-counts").join(known, "article_id", "left")
        return out.select(
            "seq", "outcome", "article_id", "published_at",
            F.coalesce("cur_edit", "born_content").alias("content"), "author",
            (F.coalesce("base_likes", F.lit(0)) + F.col("run_likes")).cast("bigint").alias("likes"),
            (F.coalesce("base_dislikes", F.lit(0)) + F.col("run_dislikes")).cast("bigint").alias("dislikes"))

    def content_edits(self) -> DataFrame:
        """Each accepted edit with the content length before and after it."""
        ev = self.judged.where(F.col("outcome") == "updated").select(
            "seq", "username", F.col("target_id").alias("article_id"), "content")
        ev = keyed_prefix(ev, ["article_id"], "seq", self.buckets,
                          lasts={"prior_edit": F.col("content")}, inclusive=False)
        art = self.lifetimes.select("article_id", F.col("content").alias("born_content"))
        out = ev.join(art, "article_id", "left").withColumn(
            "old_content", F.coalesce("prior_edit", "born_content"))
        return out.select(
            "seq", "article_id", "username",
            F.char_length("old_content").cast("bigint").alias("old_length"),
            F.char_length("content").cast("bigint").alias("new_length"),
            F.coalesce(F.col("old_content") == F.col("content"), F.lit(False)).alias("unchanged"))


def judge_log(requests: DataFrame, articles: DataFrame, high_water: int,
              reactions: DataFrame | None = None, buckets: SeqBuckets | None = None,
              materialise: bool = True, materialise_judged: bool | None = None,
              issued: DataFrame | None = None, stored: bool = False) -> Replay:
    """Judge every decoded request against the article state at its seq.

    ``issued`` (seq, new_id) names the article id of each create where ids are
    already given out; otherwise creates are numbered above ``high_water``.
    ``stored``: the requests are read from a written table, so they need no copy.

    ``materialise`` writes the decoded log and the lifetimes once to the
    shared folder (both feed several branches); ``materialise_judged``
    (default: same as ``materialise``) does the same for the judged log,
    worth it when several outputs are derived from it.
    """
    req = cut_lineage(requests) if materialise and not stored else requests
    buckets = buckets or SeqBuckets.of(req, "seq")
    valid = _is("auth_state", "valid")
    is_pub = _is("role", "publisher")
    is_mod = _is("role", "moderator")
    method = F.col("method")

    create_ok = (method == "POST") & valid & is_pub & F.col("content").isNotNull()
    creates = req.where(create_ok).select("seq", "ts", "username", "content")
    if issued is None:
        ranks = dense_rank_by(creates.select("seq"), "seq", "create_rank", buckets)  # texts stay out of the ordered pass
        issued = ranks.select("seq", (F.lit(high_water) + F.col("create_rank")).alias("new_id"))
    creates = creates.join(issued, "seq")
    born = creates.select(F.col("new_id").alias("article_id"), whole_second(F.col("ts")).alias("published_at"),
                          "content", F.col("username").alias("author"), F.col("seq").alias("born_seq"))
    lives = articles.select(*ARTICLE_COLUMNS, F.lit(None).cast("bigint").alias("born_seq")).unionByName(born)

    deletes = req.where((method == "DELETE") & valid & (is_mod | is_pub) & F.col("has_id")
                        & F.col("article_id").isNotNull()) \
        .select(F.col("seq").alias("d_seq"), "article_id", F.col("username").alias("d_user"),
                F.col("role").alias("d_role"))
    deaths = (deletes.join(lives.select("article_id", "author", "born_seq"), "article_id")
              .where((F.col("d_seq") > F.coalesce("born_seq", F.lit(MIN_LONG)))
                     & ((F.col("d_role") == "moderator") | F.coalesce(F.col("d_user") == F.col("author"), F.lit(False))))
              .groupBy("article_id").agg(F.min("d_seq").alias("died_seq")))
    lifetimes = lives.join(deaths, "article_id", "left")
    if materialise:
        lifetimes = cut_lineage(lifetimes)

    # Live-article count before each publisher list request (the one rule needing it).
    # When some given article is never deleted, something is live at every
    # position and the prefix sum is skipped (an exact shortcut).
    probe_cond = (method == "GET") & valid & is_pub & ~F.col("has_id")
    survivor = lifetimes.where(F.col("born_seq").isNull() & F.col("died_seq").isNull()).limit(1).count() > 0
    creates_side = lifetimes.where(F.col("born_seq").isNotNull()).select(
        F.col("born_seq").alias("seq"), F.lit(None).cast("boolean").alias("nothing_live"), F.col("article_id").alias("new_id"))
    needs_side = F.coalesce(create_ok, F.lit(False))
    if survivor:
        side = creates_side
    else:
        given_count = articles.agg(F.count(F.lit(1)).cast("bigint").alias("delta")) \
            .select(F.lit(buckets.low - 1).cast("bigint").alias("seq"), "delta", F.lit(False).alias("probe"))
        events = (given_count
                  .unionByName(lifetimes.where(F.col("born_seq").isNotNull())
                               .select(F.col("born_seq").alias("seq"), F.lit(1).cast("bigint").alias("delta"),
                                       F.lit(False).alias("probe")))
                  .unionByName(lifetimes.where(F.col("died_seq").isNotNull())
                               .select(F.col("died_seq").alias("seq"), F.lit(-1).cast("bigint").alias("delta"),
                                       F.lit(False).alias("probe")))
                  .unionByName(req.where(probe_cond).select("seq", F.lit(0).cast("bigint").alias("delta"),
                                                            F.lit(True).alias("probe"))))
        live_counts = keyed_prefix(events, [], "seq", buckets, sums={"live_count": F.col("delta")}) \
            .where("probe").select("seq", (F.col("live_count") <= 0).alias("nothing_live"),
                                   F.lit(None).cast("bigint").alias("new_id"))
        side = live_counts.unionByName(creates_side)
        needs_side = needs_side | F.coalesce(probe_cond, F.lit(False))

    target = lifetimes.select("article_id", F.col("author").alias("target_author"), "born_seq", "died_seq",
                              F.lit(True).alias("target_exists"))

    def with_target(rows: DataFrame) -> DataFrame:
        named = rows.where(F.col("article_id").isNotNull()).join(target, "article_id", "left")
        return named.unionByName(rows.where(F.col("article_id").isNull()), allowMissingColumns=True)

    # Requests move, texts included, only for the lookups that they need.
    j = with_target(req.where(needs_side).join(side, "seq", "left")).unionByName(
        with_target(req.where(~needs_side)), allowMissingColumns=True)
    live = (F.coalesce("target_exists", F.lit(False))
            & (F.col("born_seq").isNull() | (F.col("born_seq") < F.col("seq")))
            & (F.col("died_seq").isNull() | (F.col("seq") <= F.col("died_seq"))))
    owner = F.coalesce(F.col("username") == F.col("target_author"), F.lit(False))
    has_id = F.col("has_id")
    vote = vote_from_flags(F.col("has_like"), F.col("has_dislike"))
    nothing_live = F.coalesce("nothing_live", F.lit(False))

    get_outcome = (F.when(valid & ~(is_mod | is_pub), "ignored")
                   .when(has_id & ~live, "not_found")
                   .when(valid & is_pub & ~has_id & nothing_live, "not_found")
                   .otherwise("ok"))
    outcome = (F.when(F.col("auth_state") == "invalid", "invalid_token")
               .when((F.col("auth_state") == "anonymous") & (method != "GET"), "unauthorized")
               .when(method == "GET", get_outcome)
               .when(method == "POST", F.when(create_ok, "created").otherwise("ignored"))
               .when(method.isin("PUT", "PATCH") & (~is_pub | ~has_id), "unauthorized")
               .when(method.isin("PUT", "PATCH") & ~live, "not_found")
               .when(method == "PUT", F.when(~owner, "ignored")
                     .when(F.col("content").isNull() | (F.col("content") == ""), "bad_request")
                     .otherwise("updated"))
               .when(method == "PATCH", F.when(vote.isNull(), "bad_request").otherwise("voted"))
               .when(method == "DELETE", F.when(~(is_mod | is_pub), "ignored")
                     .when(~has_id, "bad_request")
                     .when(~live | (is_pub & ~owner), "not_found")
                     .otherwise("deleted"))
               .otherwise("unsupported"))
    judged = j.select(
        "seq", "ts", "method", "auth_state", "username", "role", "has_id", "article_id",
        "has_like", "has_dislike", "content", vote.alias("vote"),
        outcome.alias("outcome"),
        F.when(F.col("new_id").isNotNull(), F.col("new_id")).otherwise(F.col("article_id")).alias("target_id"),
        F.col("target_author"), live.alias("target_live"))
    judged = judged.withColumn("status", status_of(F.col("outcome")))
    if materialise if materialise_judged is None else materialise_judged:
        judged = cut_lineage(judged)
    return Replay(judged=judged, lifetimes=lifetimes, articles=articles, reactions=reactions,
                  high_water=high_water, buckets=buckets)


# ---- persistence ------------------------------------------------------------
#
# A run's state folder holds attempt folders and one commit marker. Each
# attempt writes its tables into a fresh ``attempt-<id>`` folder; the marker
# (``commit``, a one-row table naming the attempt and the last applied seq)
# is written last with ``errorifexists``. Readers follow the marker only, so
# a failed attempt leaves unused files behind but is never read, and nothing
# is ever written over a published table.

def _fs_exists(spark, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_state(spark, state_dir: str) -> tuple[DataFrame, DataFrame, int, int | None] | None:
    """(articles, reactions, high water, last applied seq) of a committed run, else None."""
    from gazette import schemas
    marker = f"{state_dir}/commit"
    if not _fs_exists(spark, f"{marker}/_SUCCESS"):
        return None
    row = spark.read.schema("attempt STRING, high_water BIGINT, position BIGINT").parquet(marker).first()
    base = f"{state_dir}/{row['attempt']}"
    return (spark.read.schema(schemas.ARTICLES).parquet(f"{base}/articles"),
            spark.read.schema(schemas.REACTIONS).parquet(f"{base}/reactions"),
            int(row["high_water"]), row["position"])


def state_counters_path(spark, state_dir: str) -> str:
    """Folder of the committed run's ``id_counters`` table."""
    row = spark.read.schema("attempt STRING, high_water BIGINT, position BIGINT").parquet(
        f"{state_dir}/commit").first()
    return f"{state_dir}/{row['attempt']}/id_counters"


def write_state(spark, replay: "Replay", state_dir: str, position: int | None) -> None:
    """Write tables, high-water mark and position for ``replay``; commit last."""
    import uuid

    from gazette import schemas
    from gazette.sources.tables import ARTICLE_COUNTER
    attempt = f"attempt-{uuid.uuid4().hex}"
    base = f"{state_dir}/{attempt}"
    replay.final_articles().write.mode("errorifexists").parquet(f"{base}/articles")
    replay.final_reactions().write.mode("errorifexists").parquet(f"{base}/reactions")
    high_water = replay.new_high_water()
    spark.createDataFrame([(ARTICLE_COUNTER, high_water)], schemas.ID_COUNTERS) \
        .coalesce(1).write.mode("errorifexists").parquet(f"{base}/id_counters")
    marker = spark.createDataFrame([(attempt, high_water, position)],
                                   "attempt STRING, high_water BIGINT, position BIGINT")
    try:
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{state_dir}/commit")
    except Exception:
        if read_state(spark, state_dir) is None:
            raise


def apply_run(spark, requests: DataFrame, state_dir: str,
              start: tuple[DataFrame, DataFrame, int, int | None],
              upto: int | None = None) -> tuple[DataFrame, DataFrame, int, int | None]:
    """Apply requests after the start position (and up to ``upto``) and commit the result.

    Idempotent: a committed ``state_dir`` is returned unchanged, and requests
    at or before the start position are ignored, so re-running a run or
    feeding it rows it already applied changes nothing.
    """
    done = read_state(spark, state_dir)
    if done is not None:
        return done
    articles, reactions, high_water, position = start
    todo = requests
    if position is not None:
        todo = todo.where(F.col("seq") > F.lit(position))
    if upto is not None:
        todo = todo.where(F.col("seq") <= F.lit(upto))
    replay = judge_log(todo, articles, high_water, reactions)
    if upto is not None:
        new_position = upto if position is None else max(upto, position)
    else:
        last = replay.judged.agg(F.max("seq")).first()[0]
        new_position = max((p for p in (position, last) if p is not None), default=None)
    write_state(spark, replay, state_dir, new_position)
    return read_state(spark, state_dir)
