"""Job entry points: each takes a session and the folder of the service's tables.

These are what a scheduler runs. Each reads the tables it needs, runs one
operator or plan over the whole tables, writes a new table where the job
publishes one (below the session's shared checkpoint folder) and returns the
result as a DataFrame. The token signing key comes from the session setting
``spark.gazette.token.key`` or the ``GAZETTE_TOKEN_KEY`` environment variable,
never from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.requests import article_id_param
from gazette.functions.tokens import signing_key
from gazette.operators import approx, changes, engagement, lookups, quality, views
from gazette.plans import replay as rp
from gazette.plans import caching, masking, reports, roles, texts, traction, undo
from gazette.plans import requests as rq
from gazette.plans.close import close_period
from gazette.plans.compaction import compact_log
from gazette.plans.erasure import PEOPLE
from gazette.plans.erasure import erase_users as erase
from gazette.session import new_work_dir
from gazette.sources import tables as tb
from gazette.sources.sinks import export_json, write_high_water, write_table


# ---- helpers ----------------------------------------------------------------

def _t(spark: SparkSession, tables_dir: str) -> tb.ServiceTables:
    return tb.load_tables(spark, tables_dir)


def requested_ids(raw_requests: DataFrame) -> DataFrame:
    """Distinct article ids named by the log (``params['id']`` as decoded)."""
    return (raw_requests.select(article_id_param(F.col("params")).alias("article_id"))
            .where(F.col("article_id").isNotNull()).distinct())


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.decode_requests(tb.read_raw_requests(spark, tables_dir), signing_key(spark))


def _median_seq(raw_requests: DataFrame) -> int:
    return int(raw_requests.agg(F.percentile_approx("seq", 0.5, 10_000)).first()[0])


def _replay(spark: SparkSession, tables_dir: str, upto: int | None = None, single_use: bool = False) -> rp.Replay:
    """Judge the log; ``single_use`` when only one output is read from the judged log."""
    t = _t(spark, tables_dir)
    req = rq.decode_requests(t.raw_requests, signing_key(spark))
    if upto is not None:
        req = req.where(F.col("seq") <= F.lit(upto))
    return rp.judge_log(req, t.articles, t.high_water, t.reactions, materialise_judged=not single_use)


# ---- views ------------------------------------------------------------------

def public_feed(spark, tables_dir):
    return views.public_feed(tb.read_articles(spark, tables_dir))


def public_detail(spark, tables_dir):
    ids = requested_ids(tb.read_raw_requests(spark, tables_dir))
    return views.public_detail(tb.read_articles(spark, tables_dir), ids)


def publisher_feed(spark, tables_dir):
    return views.publisher_feed(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def publisher_detail(spark, tables_dir):
    ids = requested_ids(tb.read_raw_requests(spark, tables_dir))
    return views.publisher_detail(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir), ids)


def moderator_feed(spark, tables_dir):
    return views.moderator_feed(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def moderator_detail(spark, tables_dir):
    ids = requested_ids(tb.read_raw_requests(spark, tables_dir))
    return views.moderator_detail(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir), ids)


def view_for_role(spark, tables_dir, role: str | None = "moderator"):
    return views.view_for_role(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir), role)


def export_feed_json(spark, tables_dir, role: str | None = "moderator"):
    view = view_for_role(spark, tables_dir, role)
    return export_json(view, new_work_dir(spark, "feed-json"))


# ---- aggregates and joins -----------------------------------------------------

def article_vote_counts(spark, tables_dir):
    return views.article_vote_counts(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def vote_counts(spark, tables_dir):
    return views.vote_counts(tb.read_reactions(spark, tables_dir))


def voter_lists(spark, tables_dir):
    return views.voter_lists(tb.read_reactions(spark, tables_dir))


def articles_with_reactions(spark, tables_dir):
    return lookups.articles_with_reactions(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def voters_of_articles(spark, tables_dir):
    return lookups.voters_of_articles(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def live_reactions(spark, tables_dir):
    purged = lookups.live_reactions(tb.read_reactions(spark, tables_dir), tb.read_articles(spark, tables_dir))
    return write_table(purged, new_work_dir(spark, "reactions"))


def author_engagement(spark, tables_dir):
    return engagement.author_engagement(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def voter_activity(spark, tables_dir):
    return engagement.voter_activity(tb.read_reactions(spark, tables_dir), tb.read_articles(spark, tables_dir))


def self_votes(spark, tables_dir):
    return engagement.self_votes(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


# ---- data quality -------------------------------------------------------------

def dedupe_reactions(spark, tables_dir):
    clean, quarantine = quality.dedupe_reactions(tb.read_reactions(spark, tables_dir))
    out = new_work_dir(spark, "reactions-dedupe")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/reactions")


def repair_reactions(spark, tables_dir):
    """Write the repaired vote table and a quarantine of the pairs set aside; return the former."""
    t = _t(spark, tables_dir)
    repaired, aside = quality.repair_reactions(t.reactions, tb.read_vote_history(spark, tables_dir), t.articles, t.accounts)
    out = new_work_dir(spark, "reactions-repaired")
    write_table(aside, f"{out}/quarantine")
    return write_table(repaired, f"{out}/reactions")


def reaction_anomalies(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.reaction_anomalies(t.reactions, t.articles, t.accounts)


def author_anomalies(spark, tables_dir):
    return quality.author_anomalies(tb.read_articles(spark, tables_dir), tb.read_accounts(spark, tables_dir))


def duplicate_content_articles(spark, tables_dir):
    return quality.duplicate_content_articles(tb.read_articles(spark, tables_dir))


def dedupe_request_log(spark, tables_dir):
    clean, quarantine = rq.dedupe_request_log(tb.read_raw_requests(spark, tables_dir))
    out = new_work_dir(spark, "request-log-dedupe")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/raw_requests")


def validate_request_log(spark, tables_dir, late_after_seconds: float = 60.0):
    """Write the log once, split by whether a request breaks an input rule, and return the broken rules."""
    checked = rq.checked_log(rq.audited_log(tb.read_raw_requests(spark, tables_dir), signing_key(spark)), late_after_seconds)
    split = checked.withColumn("part", F.when(F.size("issues") > 0, "quarantine").otherwise("clean"))
    written = write_table(split, new_work_dir(spark, "request-log-checked"), partition_by=["part"])
    return written.where("part = 'quarantine'").select("seq", "issues")


def late_requests(spark, tables_dir):
    return rq.late_arrivals(tb.read_raw_requests(spark, tables_dir))


# ---- tokens -------------------------------------------------------------------

def audit_tokens(spark, tables_dir):
    return rq.audit_tokens(tb.read_raw_requests(spark, tables_dir), signing_key(spark))


def invalid_token_reasons(spark, tables_dir):
    return rq.invalid_token_reasons(tb.read_raw_requests(spark, tables_dir), signing_key(spark))


def token_sessions(spark, tables_dir):
    return rq.token_sessions(tb.read_raw_requests(spark, tables_dir), signing_key(spark))


def unknown_token_users(spark, tables_dir):
    return rq.unknown_token_users(tb.read_raw_requests(spark, tables_dir), tb.read_accounts(spark, tables_dir),
                                  signing_key(spark))


def stale_token_roles(spark, tables_dir):
    return rq.stale_token_roles(tb.read_raw_requests(spark, tables_dir), tb.read_accounts(spark, tables_dir),
                                signing_key(spark))


def resolve_roles(spark, tables_dir):
    return rq.resolve_roles(tb.read_raw_requests(spark, tables_dir), tb.read_accounts(spark, tables_dir),
                            signing_key(spark))


def redact_request_log(spark, tables_dir):
    red = rq.redacted_log(tb.read_raw_requests(spark, tables_dir), signing_key(spark))
    out = new_work_dir(spark, "request-log-redacted")
    # Rows of a day meet in few tasks, as many as its size needs, so that days get few and large files.
    red.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(out)
    return spark.read.parquet(out).select(*red.columns)


def approx_daily_callers(spark, tables_dir):
    audited = rq.audited_log(tb.read_raw_requests(spark, tables_dir), signing_key(spark)).select(
        "ts", F.col("tok_auth_state").alias("auth_state"), F.col("tok_username").alias("username"))
    return approx.approx_daily_callers(audited)


# ---- decoded requests -----------------------------------------------------------

def decode_requests(spark, tables_dir):
    return write_table(_decoded(spark, tables_dir), new_work_dir(spark, "requests"), sort_within=["seq"])


def decode_votes(spark, tables_dir):
    return rq.decode_votes(_decoded(spark, tables_dir))


def validate_content(spark, tables_dir):
    return rq.validate_content(_decoded(spark, tables_dir))


def check_targets(spark, tables_dir):
    return lookups.check_targets(_decoded(spark, tables_dir), tb.read_articles(spark, tables_dir))


def owned_by_caller(spark, tables_dir):
    return lookups.owned_by_caller(_decoded(spark, tables_dir), tb.read_articles(spark, tables_dir))


def current_votes(spark, tables_dir):
    t = _t(spark, tables_dir)
    cmds = changes.vote_commands(rq.decode_requests(t.raw_requests, signing_key(spark)), t.articles)
    return lookups.current_votes(cmds, t.reactions)


def approx_hot_targets(spark, tables_dir):
    return approx.hot_targets(_decoded(spark, tables_dir))


def top_requested_articles(spark, tables_dir, k: int = 10):
    return approx.top_requested(_decoded(spark, tables_dir), k)


def approx_distinct_voters(spark, tables_dir):
    return approx.approx_distinct_voters(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def approx_content_length_quantiles(spark, tables_dir):
    return approx.content_length_quantiles(tb.read_articles(spark, tables_dir))


# ---- bulk changes against the given tables -------------------------------------

def publish_articles(spark, tables_dir):
    t = _t(spark, tables_dir)
    req = rq.decode_requests(t.raw_requests, signing_key(spark))
    out = new_work_dir(spark, "publish")
    high_water = t.high_water
    published = write_table(changes.publish_articles(t.articles, req, high_water), f"{out}/articles")
    created = published.where(F.col("article_id") > F.lit(high_water)).count()
    write_high_water(spark, high_water + created, f"{out}/id_counters")
    return published


def edit_articles(spark, tables_dir):
    t = _t(spark, tables_dir)
    edited = changes.edit_articles(t.articles, rq.decode_requests(t.raw_requests, signing_key(spark)))
    return write_table(edited, new_work_dir(spark, "articles"))


def upsert_votes(spark, tables_dir):
    t = _t(spark, tables_dir)
    merged = changes.upsert_votes(t.reactions, t.articles, rq.decode_requests(t.raw_requests, signing_key(spark)))
    return write_table(merged, new_work_dir(spark, "reactions"))


def moderator_delete(spark, tables_dir):
    t = _t(spark, tables_dir)
    kept = changes.moderator_delete(t.articles, rq.decode_requests(t.raw_requests, signing_key(spark)))
    return write_table(kept, new_work_dir(spark, "articles"))


def owner_delete(spark, tables_dir):
    t = _t(spark, tables_dir)
    kept = changes.owner_delete(t.articles, rq.decode_requests(t.raw_requests, signing_key(spark)))
    return write_table(kept, new_work_dir(spark, "articles"))


# ---- replay of the whole log -------------------------------------------------------

def request_outcomes(spark, tables_dir):
    return _replay(spark, tables_dir, single_use=True).outcomes()


def replay_log(spark, tables_dir) -> str:
    """Replay the whole log and commit articles, reactions and the high-water mark; return the state folder."""
    t = _t(spark, tables_dir)
    req = rq.decode_requests(t.raw_requests, signing_key(spark))
    state_dir = new_work_dir(spark, "replay")
    rp.apply_run(spark, req, state_dir, (t.articles, t.reactions, t.high_water, None))
    return state_dir


def replay_log_articles(spark, tables_dir):
    return rp.read_state(spark, replay_log(spark, tables_dir))[0]


def replay_log_reactions(spark, tables_dir):
    return rp.read_state(spark, replay_log(spark, tables_dir))[1]


def replay_high_water(spark, tables_dir):
    state_dir = replay_log(spark, tables_dir)
    return spark.read.schema(tb.schemas.ID_COUNTERS).parquet(rp.state_counters_path(spark, state_dir))


def replay_log_resume(spark, tables_dir, cut: int | None = None):
    """Replay in two committed runs split at ``cut`` (default: the log's median seq)."""
    t = _t(spark, tables_dir)
    req = rq.decode_requests(t.raw_requests, signing_key(spark))
    cut = _median_seq(t.raw_requests) if cut is None else cut
    base = new_work_dir(spark, "replay-resume")
    first = rp.apply_run(spark, req, f"{base}/run-1", (t.articles, t.reactions, t.high_water, None), upto=cut)
    second = rp.apply_run(spark, req, f"{base}/run-2", first)
    return second[0]


def articles_as_of(spark, tables_dir, upto: int | None = None):
    """The article table as of ``upto`` (default: the log's median seq)."""
    if upto is None:
        upto = _median_seq(tb.read_raw_requests(spark, tables_dir))
    return _replay(spark, tables_dir, upto).final_articles()


def article_lifetimes(spark, tables_dir):
    return reports.article_lifetimes(_replay(spark, tables_dir, single_use=True))


def write_receipts(spark, tables_dir):
    return _replay(spark, tables_dir).receipts()


def vote_change_log(spark, tables_dir):
    return _replay(spark, tables_dir).vote_changes().drop("ts")


def content_edit_history(spark, tables_dir):
    return _replay(spark, tables_dir).content_edits()


def publisher_activity_daily(spark, tables_dir):
    return reports.publisher_activity_daily(_replay(spark, tables_dir, single_use=True))


def moderator_actions(spark, tables_dir):
    return reports.moderator_actions(_replay(spark, tables_dir, single_use=True))


def daily_article_engagement(spark, tables_dir):
    return reports.daily_article_engagement(_replay(spark, tables_dir, single_use=True))


def hourly_outcome_counts(spark, tables_dir):
    return reports.hourly_outcome_counts(_replay(spark, tables_dir, single_use=True).judged)


def caller_outcome_summary(spark, tables_dir):
    return reports.caller_outcome_summary(_replay(spark, tables_dir, single_use=True))


def vote_flip_rate_daily(spark, tables_dir):
    return reports.vote_flip_rate_daily(_replay(spark, tables_dir))


def author_role_drift(spark, tables_dir):
    return reports.author_role_drift(_replay(spark, tables_dir, single_use=True),
                                     tb.read_accounts(spark, tables_dir))


def request_latency_by_outcome(spark, tables_dir):
    judged = _replay(spark, tables_dir, single_use=True).judged
    return reports.request_latency_by_outcome(judged, rq.distinct_log(tb.read_raw_requests(spark, tables_dir)))


def orphaned_votes_after_replay(spark, tables_dir):
    r = _replay(spark, tables_dir)
    return reports.orphaned_votes_after_replay(r, r.final_articles(), r.final_reactions())


def feed_changes(spark, tables_dir):
    r = _replay(spark, tables_dir)
    return reports.feed_changes(r.articles, r.reactions, r.final_articles(), r.final_reactions())


def article_versions(spark, tables_dir):
    return texts.article_versions(_replay(spark, tables_dir))


def votes_on_replaced_text(spark, tables_dir):
    return texts.votes_on_replaced_text(_replay(spark, tables_dir))


def lost_submissions(spark, tables_dir):
    return texts.lost_submissions(_replay(spark, tables_dir))


def engagement_velocity(spark, tables_dir):
    return traction.engagement_velocity(_replay(spark, tables_dir), tb.read_vote_history(spark, tables_dir))


def vote_bursts(spark, tables_dir):
    return traction.vote_bursts(_replay(spark, tables_dir, single_use=True), tb.read_vote_history(spark, tables_dir))


def voter_retention(spark, tables_dir):
    return traction.voter_retention(_replay(spark, tables_dir, single_use=True), tb.read_vote_history(spark, tables_dir))


def read_cache_hits(spark, tables_dir):
    return caching.read_cache_hits(_replay(spark, tables_dir))


def compact_request_log(spark, tables_dir):
    compacted = compact_log(tb.read_raw_requests(spark, tables_dir), _replay(spark, tables_dir))
    return write_table(compacted, new_work_dir(spark, "request-log-compacted"))


def undo_accounts(spark, tables_dir, names: list[str] | None = None, out_dir: str | None = None):
    """Write the tables as if ``names`` (default: who deleted most) had sent nothing, and return the articles that differ."""
    whole = _replay(spark, tables_dir)
    names = undo.busiest_deleter(whole) if names is None else names
    restored = undo.without_accounts(whole, names)
    out = out_dir or new_work_dir(spark, "undone")
    tables = (write_table(restored.final_articles(), f"{out}/articles"), write_table(restored.final_reactions(), f"{out}/reactions"))
    write_high_water(spark, whole.new_high_water(), f"{out}/id_counters")
    return undo.changed_articles(tables, (whole.final_articles(), whole.final_reactions()))


def role_revocation_impact(spark, tables_dir):
    t = _t(spark, tables_dir)
    return roles.role_revocation_impact(rq.decode_requests(t.raw_requests, signing_key(spark)), t.accounts, t.articles, t.high_water)


def nightly_close(spark, tables_dir, out_dir: str | None = None):
    """Close the log period into ``out_dir`` (name it to be able to repeat a failed run) and report the changes."""
    return close_period(_t(spark, tables_dir), tb.read_vote_history(spark, tables_dir), signing_key(spark),
                        out_dir or new_work_dir(spark, "close"))


def erase_users(spark, tables_dir, names: list[str] | None = None, out_dir: str | None = None):
    """Write all tables without the given people (default: those without an account) and report their rows."""
    tables = {name: tb.read_table(spark, tables_dir, name) for name in PEOPLE}
    return erase(tables, out_dir or new_work_dir(spark, "erased"), names)


def masked_copy(spark, tables_dir, masking_key: bytes = b"demo-masking", new_key: bytes = b"demo-copy-signing", out_dir: str | None = None):
    """Write a copy of all tables for testing and return its log. Pass secret keys of your own for a copy that leaves the team."""
    tables = {name: tb.read_table(spark, tables_dir, name) for name in (*masking.NAMED, "id_counters", "raw_requests")}
    return masking.masked_copy(tables, signing_key(spark), masking_key, new_key, out_dir or new_work_dir(spark, "masked"))


# ---- streaming ------------------------------------------------------------------------
# Each job streams the tables folder's raw_requests file to completion
# (availableNow) with a fresh checkpoint and returns what the stream wrote.

def _stream_dirs(spark, label):
    base = new_work_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint", base


def stream_dedupe_requests(spark, tables_dir):
    from gazette.streaming import log_stream
    out, ck, _ = _stream_dirs(spark, "stream-dedupe")
    log_stream.stream_dedupe(spark, tables_dir, out, ck, file_glob="raw_requests.parquet").awaitTermination()
    return spark.read.schema(tb.schemas.RAW_REQUESTS).parquet(out)


def stream_decode_requests(spark, tables_dir):
    from gazette.streaming import log_stream
    out, ck, _ = _stream_dirs(spark, "stream-decode")
    log_stream.stream_decode(spark, tables_dir, out, ck, signing_key(spark),
                             file_glob="raw_requests.parquet").awaitTermination()
    return spark.read.schema(tb.schemas.REQUESTS).parquet(out)


def stream_token_audit(spark, tables_dir):
    from gazette.streaming import log_stream
    out, ck, _ = _stream_dirs(spark, "stream-audit")
    log_stream.stream_token_audit(spark, tables_dir, out, ck, signing_key(spark),
                                  file_glob="raw_requests.parquet").awaitTermination()
    return spark.read.schema("seq BIGINT, auth_state STRING, username STRING, role STRING, exp BIGINT").parquet(out)


def run_log_applier(spark, tables_dir):
    """Stream the whole log through a fresh :class:`LogApplier`; return the applier."""
    from gazette.streaming.applier import LogApplier, start_applier
    _, ck, base = _stream_dirs(spark, "stream-apply")
    t = _t(spark, tables_dir)
    root = tables_dir.rstrip("/")
    applier = LogApplier(f"{base}/state", f"{root}/articles.parquet", f"{root}/reactions.parquet",
                         t.high_water, signing_key(spark))
    start_applier(spark, applier, tables_dir, ck, file_glob="raw_requests.parquet").awaitTermination()
    return applier


def stream_replay_articles(spark, tables_dir):
    return run_log_applier(spark, tables_dir).snapshot(spark)[0]


def stream_replay_reactions(spark, tables_dir):
    return run_log_applier(spark, tables_dir).snapshot(spark)[1]


def stream_moderator_feed(spark, tables_dir):
    return run_log_applier(spark, tables_dir).feed(spark)


def stream_vote_counts(spark, tables_dir):
    return run_log_applier(spark, tables_dir).feed(spark).select("article_id", "likes", "dislikes")


def stream_request_outcomes(spark, tables_dir):
    return run_log_applier(spark, tables_dir).outcomes(spark)


def stream_hourly_outcomes(spark, tables_dir):
    return run_log_applier(spark, tables_dir).hourly_counts(spark)


# ---- graphs and similarity -----------------------------------------------------------

def voter_graph_components(spark, tables_dir):
    from gazette.operators.graph import voter_graph_components as components
    return components(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def near_copy_groups(spark, tables_dir):
    from gazette.operators.similarity import near_copy_groups as groups
    return groups(tb.read_articles(spark, tables_dir))


def recommend_articles(spark, tables_dir, k: int = 10):
    from gazette.operators.recommend import recommend_articles as recommend
    t = _t(spark, tables_dir)
    return recommend(t.reactions, t.articles, t.accounts, k)


def author_influence(spark, tables_dir):
    from gazette.operators.influence import author_influence as influence
    return influence(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def reciprocal_likers(spark, tables_dir):
    from gazette.operators.influence import reciprocal_likers as pairs
    return pairs(tb.read_articles(spark, tables_dir), tb.read_reactions(spark, tables_dir))


def article_search_index(spark, tables_dir):
    from gazette.operators import search
    return search.write_search_index(search.article_search_index(tb.read_articles(spark, tables_dir)), new_work_dir(spark, "search-index"))
