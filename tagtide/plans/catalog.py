"""One job per named query, each taking a SparkSession and a table root.

A table root is a folder holding ``<table>.parquet`` datasets: the question
history, the lake as read back, staging, landed API pages, the message log,
push events, repository languages, the push tally and the backfill ledger.
Jobs that write tables put them below the workspace folder
(``tagtide.session.workspace``): model tables in a stable ``warehouse`` folder
they replace, and run-scoped outputs (lakes, staging appends, stream state) in
a fresh folder per run.  Each job returns the table it computed or wrote.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators import audits, counterfactual, cycles, graph, language_trends, loading, marts, periods
from tagtide.operators import pushes, questions
from tagtide.operators import regression, tag_stats, trends
from tagtide.operators import validation
from tagtide.plans import history, loads, relayout
from tagtide.plans.marts import MODEL_TABLES, UNION, read_union, replace_lake, replace_loads
from tagtide.plans.marts import build_marts as _build_marts
from tagtide.plans.marts import refresh_marts as _refresh_marts
from tagtide.plans.rebuild import rebuild_from_raw as _rebuild
from tagtide.session import configure, ensure_checkpoint_dir, new_run_dir, workspace
from tagtide.sinks import lake as lake_sink
from tagtide.sinks.messages import publish_messages as publish
from tagtide.sinks.tables import materialize
from tagtide.sources import tables as src
from tagtide.sources.messages import decode_messages as _decode
from tagtide.sources.pages import flatten_pages as _flatten
from tagtide.streaming import deliveries
from tagtide.streaming import messages as msg_streams
from tagtide.streaming import pushes as push_streams
from tagtide.streaming import scores


def _start(spark: SparkSession) -> SparkSession:
    return configure(spark)


def warehouse(spark: SparkSession) -> str:
    """The folder holding the model tables this package replaces on each run."""
    return f"{workspace(spark)}/tagtide/warehouse"


def _union(spark: SparkSession, root: str) -> DataFrame:
    return questions.all_questions(src.read_history(spark, root), src.read_lake(spark, root))


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_language_counts(_union(spark, root))


def _kept(df: DataFrame) -> DataFrame:
    """A small table that later steps read several times, computed once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _compare(spark: SparkSession, root: str) -> DataFrame:
    return marts.compare_activity(_monthly(spark, root), src.read_push_activity(spark, root))


def _model(spark: SparkSession, query: str, df: DataFrame) -> DataFrame:
    """Replace the model's table in the warehouse and return the stored rows."""
    path = posixpath.join(warehouse(spark), MODEL_TABLES[query])
    materialize(df, path)
    return spark.read.parquet(path)


# The six models and the job that rebuilds them together.

def all_questions(spark: SparkSession, root: str) -> DataFrame:
    """History snapshot plus lake, every row kept; written as ``questions_completes``."""
    _start(spark)
    replace_loads(_union(spark, root), posixpath.join(warehouse(spark), UNION))
    return read_union(spark, warehouse(spark))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Questions per UTC day since 2017; written as ``questions_ia_dans_le_temps``."""
    _start(spark)
    return marts.order_daily(_model(spark, "daily_volume", marts.daily_volume(_union(spark, root))))


def daily_python_volume(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of the tag python per UTC day since 2017; written as ``impact_ia_sur_python``."""
    _start(spark)
    return marts.order_daily(_model(spark, "daily_python_volume", marts.daily_tag_volume(_union(spark, root))))


def daily_focus_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily occurrences of the seven focus languages since 2020; written as ``avant_apres_chatgpt``."""
    _start(spark)
    df = marts.daily_language_counts(_union(spark, root))
    return marts.order_daily(_model(spark, "daily_focus_language_counts", df))


def monthly_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly occurrences of the 58 language tags; written as ``evolution_langages_par_annee``."""
    _start(spark)
    return marts.order_monthly(_model(spark, "monthly_language_counts", _monthly(spark, root)))


def compare_push_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly questions beside monthly pushes per language; written as ``comparaison_so_github``."""
    _start(spark)
    return marts.order_compare(_model(spark, "compare_push_activity", _compare(spark, root)))


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all six model tables in the warehouse; one row per table with its row count."""
    _start(spark)
    return _build_marts(spark, src.read_history(spark, root), src.read_lake(spark, root),
                        src.read_push_activity(spark, root), warehouse(spark))


# History, union and tag rows.

def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace the history table: questions created on or after 2008-01-01."""
    _start(spark)
    path = posixpath.join(warehouse(spark), "questions")
    history.snapshot_history(src.read_history(spark, root), path)
    return spark.read.parquet(path)


def all_questions_distinct(spark: SparkSession, root: str) -> DataFrame:
    """History plus lake with one row per id, the lake copy with the smallest file name preferred."""
    _start(spark)
    return questions.all_questions_distinct(src.read_history(spark, root), src.read_lake(spark, root))


def history_lake_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Ids both in the history snapshot and in the lake, with whether their copies agree."""
    _start(spark)
    return questions.history_lake_overlap(src.read_history(spark, root), src.read_lake(spark, root))


def question_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag occurrence of every question in history plus lake."""
    _start(spark)
    return questions.question_tag_rows(_union(spark, root))


def questions_tagged_between(spark: SparkSession, root: str) -> DataFrame:
    """Questions created in the backfill window that carry at least one of the 58 languages."""
    _start(spark)
    return questions.tagged_between(_union(spark, root))


def source_coverage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month: rows from history and from the lake, untagged rows and rows without a tracked language."""
    _start(spark)
    q = questions.all_questions(src.read_history(spark, root), src.read_lake(spark, root), with_origin=True)
    return language_trends.source_coverage_monthly(q)


# Language series and their analyses.

def yearly_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly occurrences of each of the 58 language tags."""
    _start(spark)
    return marts.yearly_language_counts(_union(spark, root))


def language_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each language's share of its month's language-tag occurrences."""
    _start(spark)
    return language_trends.language_share_monthly(_monthly(spark, root))


def language_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each language's monthly occurrences against the calendar month before."""
    _start(spark)
    return language_trends.language_month_over_month(_kept(_monthly(spark, root)))


def language_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First, last and peak month of each language, its total and its last twelve months."""
    _start(spark)
    return language_trends.language_lifecycle(_kept(_monthly(spark, root)))


def top_languages_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten most asked-about languages of each month."""
    _start(spark)
    return language_trends.top_languages_per_month(_monthly(spark, root))


def python_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily python occurrences over all questions of the day, since 2017."""
    _start(spark)
    return language_trends.python_share_daily(_union(spark, root))


def focus_languages_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Focus-language occurrences in the year before and the year from 2022-11-30, and their ratio."""
    _start(spark)
    return language_trends.focus_languages_before_after(_union(spark, root))


def score_answer_stats_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per year and language: questions, average score and the share left unanswered."""
    _start(spark)
    return language_trends.score_answer_stats_by_language(_union(spark, root))


def language_correlation_questions_pushes(spark: SparkSession, root: str) -> DataFrame:
    """Per language, Pearson correlation of monthly questions and monthly pushes."""
    _start(spark)
    return language_trends.language_correlation(_compare(spark, root))


def push_question_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Pushes per question for each month and language present on both sides."""
    _start(spark)
    return language_trends.push_question_ratio(_compare(spark, root))


def approx_distinct_questions_per_language_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct questions per month and language, counted exactly."""
    _start(spark)
    return language_trends.distinct_questions_per_language_month(_union(spark, root))


def approx_score_quantiles_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of score per language."""
    _start(spark)
    return language_trends.approx_score_quantiles_by_language(_union(spark, root))


def release_effect_regression(spark: SparkSession, root: str) -> DataFrame:
    """Level and slope change of monthly focus-language volume from December 2022, by least squares."""
    _start(spark)
    return regression.release_effect_regression(_union(spark, root))


def language_trajectory_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Languages grouped by the shape of their monthly curves (k-means)."""
    _start(spark)
    return trends.language_trajectory_clusters(_kept(_monthly(spark, root)))


def question_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six-month forecast of monthly occurrences per language from a log-linear trend."""
    _start(spark)
    u = _union(spark, root)
    return trends.question_volume_forecast(_kept(marts.monthly_language_counts(u)), questions.last_complete_month(u))


def language_volume_changepoints(spark: SparkSession, root: str) -> DataFrame:
    """Days where a language's daily volume shifts regime."""
    _start(spark)
    return trends.language_volume_changepoints(_union(spark, root))


def language_rank_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly rank of each language and its change from the year before."""
    _start(spark)
    return language_trends.language_rank_yearly(_kept(marts.yearly_language_counts(_union(spark, root))))


def push_question_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per language, correlation of monthly questions with pushes shifted by -6..6 months."""
    _start(spark)
    return language_trends.push_question_lead_lag(_kept(_compare(spark, root)))


def decline_or_less_asking(spark: SparkSession, root: str) -> DataFrame:
    """Per language and year since the AI chat release: a real decline, or only fewer questions."""
    _start(spark)
    years = language_trends.activity_years(_monthly(spark, root), src.read_push_activity(spark, root))
    return language_trends.decline_or_less_asking(_kept(years))


def distinct_questions_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct questions of the focus languages and of all 58 in the year up to each month."""
    _start(spark)
    path = posixpath.join(new_run_dir(spark, "distinct_questions_by_period"), "bitmaps")
    materialize(periods.question_bitmaps(_union(spark, root)), path)
    return periods.distinct_questions_by_period(spark.read.parquet(path))


def score_quantiles_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of score per language in the year up to each month."""
    _start(spark)
    path = posixpath.join(new_run_dir(spark, "score_quantiles_by_period"), "sketches")
    materialize(periods.score_sketches(_union(spark, root)), path)
    return periods.score_quantiles_by_period(spark.read.parquet(path))


def language_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The strongest cycle in each language's share of questions, if there is one."""
    _start(spark)
    return cycles.language_cycles(_kept(_monthly(spark, root)))


def release_counterfactual(spark: SparkSession, root: str) -> DataFrame:
    """Questions of each focus language after the AI chat release, beside those expected without it."""
    _start(spark)
    return counterfactual.release_counterfactual(_kept(_monthly(spark, root)))


# Tags.

def tag_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which tags go with combinations of two or more others."""
    _start(spark)
    return tag_stats.tag_rules(_union(spark, root))


def rising_tags(spark: SparkSession, root: str) -> DataFrame:
    """The twenty tags that grew most over the last twelve months against the twelve before."""
    _start(spark)
    u = _union(spark, root)
    return tag_stats.rising_tags(u, questions.last_complete_month(u))


def tag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each tag first appeared, by which question, and how many rows carry it."""
    _start(spark)
    return tag_stats.tag_first_seen(_union(spark, root))


def approx_top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tags holding at least 1% of all tag occurrences, with their counts."""
    _start(spark)
    return tag_stats.top_tags(_union(spark, root))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Rows carrying each pair of tags together."""
    _start(spark)
    return tag_stats.tag_cooccurrence(_union(spark, root))


def tag_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of tags linked by at least 20 co-occurring rows."""
    _start(spark)
    edges = graph.support_edges(tag_stats.tag_cooccurrence(_union(spark, root)))
    return graph.connected_components(edges)


def tag_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of tags on the co-occurrence graph."""
    _start(spark)
    edges = graph.support_edges(tag_stats.tag_cooccurrence(_union(spark, root)))
    return graph.weighted_pagerank(edges)


def tag_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored tag strings with each known defect, per source."""
    _start(spark)
    return tag_stats.tag_quality_audit({
        "history": src.read_history(spark, root),
        "staging": src.read_staging(spark, root),
        "lake": src.read_lake(spark, root),
    })


def repair_brace_tags(spark: SparkSession, root: str) -> DataFrame:
    """Staging tags stored as '{a,b}' with their '|'-joined form."""
    _start(spark)
    return audits.repair_brace_tags(src.read_staging(spark, root))


# Push activity.

def monthly_push_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pushes per repository language, rebuilt from raw events."""
    _start(spark)
    return pushes.monthly_push_by_language(src.read_push_events(spark, root), src.read_repo_languages(spark, root))


def push_activity_primary_language(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pushes per language, each repository credited to its largest language only."""
    _start(spark)
    return pushes.push_activity_primary_language(src.read_push_events(spark, root),
                                                 src.read_repo_languages(spark, root))


def top_pushed_repos_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten repositories with the most pushes each month."""
    _start(spark)
    return pushes.top_pushed_repos_per_month(src.read_push_events(spark, root))


def language_bytes_totals(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and bytes of code per repository language."""
    _start(spark)
    return pushes.language_bytes_totals(src.read_repo_languages(spark, root))


def monthly_active_repos_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Distinct repositories pushed per month and repository language."""
    _start(spark)
    return pushes.monthly_active_repos_by_language(src.read_push_events(spark, root),
                                                   src.read_repo_languages(spark, root))


def repo_language_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the share of pushes whose repository has known languages."""
    _start(spark)
    return pushes.repo_language_coverage(src.read_push_events(spark, root), src.read_repo_languages(spark, root))


def approx_distinct_pushers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pushes and distinct pushing accounts per month, counted exactly."""
    _start(spark)
    return pushes.distinct_pushers_per_month(src.read_push_events(spark, root))


def push_activity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept monthly push tally beside the one rebuilt from events."""
    _start(spark)
    built = pushes.monthly_push_by_language(src.read_push_events(spark, root), src.read_repo_languages(spark, root))
    return pushes.push_activity_reconciliation(src.read_push_activity(spark, root), built)


def push_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of pushes to one repository, from the event stream."""
    _start(spark)
    run = new_run_dir(spark, "push_bursts")
    return pushes.push_bursts(push_streams.stream_dedup_push_events(
        spark, src.table_path(root, "push_events"), posixpath.join(run, "events"), posixpath.join(run, "checkpoint")))


# Lake and staging.

def lake_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per lake month folder: files, rows, distinct ids and days, and extra copies."""
    _start(spark)
    return audits.lake_manifest(src.read_lake(spark, root))


def lake_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ids stored more than once in the lake, with their files and whether the copies agree."""
    _start(spark)
    return audits.lake_duplicates(src.read_lake(spark, root))


def staging_lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day: staging and lake ids, and ids missing from either side."""
    _start(spark)
    return audits.staging_lake_reconciliation(src.read_staging(spark, root), src.read_lake(spark, root))


def export_day(spark: SparkSession, root: str, day: _dt.date = _dt.date(2026, 7, 21)) -> DataFrame:
    """Write one UTC day of staging into a new lake under ``date=<month>/day=<day>``."""
    _start(spark)
    lake_root = posixpath.join(new_run_dir(spark, "export_day"), "lake")
    lake_sink.export_day(src.read_staging(spark, root), lake_root, day)
    return src.read_lake_layout(spark, lake_root).where(F.col("day") == F.lit(day))


def export_months(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-export staging 2022-09-01 to 2026-06-17 into a new lake; the per-month manifest."""
    _start(spark)
    lake_root = posixpath.join(new_run_dir(spark, "export_months"), "lake")
    lake_sink.export_months(src.read_staging(spark, root), lake_root)
    return lake_sink.manifest(src.read_lake_layout(spark, lake_root))


def migrate_lake_layout(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the mixed daily and monthly lake files, once per distinct row, into a new root."""
    _start(spark)
    lake_root = posixpath.join(new_run_dir(spark, "migrate_lake_layout"), "lake")
    relayout.migrate(src.read_lake(spark, root), lake_root)
    return src.read_lake_layout(spark, lake_root)


def repair_lake(spark: SparkSession, root: str) -> DataFrame:
    """A clean lake with every question of lake and staging once and brace-list tags repaired."""
    _start(spark)
    lake_root = posixpath.join(new_run_dir(spark, "repair_lake"), "lake")
    return relayout.repair_lake(spark, src.read_lake(spark, root), src.read_staging(spark, root), lake_root)


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Export what the lake lacks, add it to the models and list every count that changed."""
    _start(spark)
    run = new_run_dir(spark, "refresh_marts")
    history, lake = src.read_history(spark, root), src.read_lake(spark, root)
    activity, models = src.read_push_activity(spark, root), posixpath.join(run, "warehouse")
    _build_marts(spark, history, lake, activity, models)
    return _refresh_marts(spark, lake, src.read_staging(spark, root), activity, posixpath.join(run, "lake"), models)


def repair_marts(spark: SparkSession, root: str) -> DataFrame:
    """Repair the lake, bring the models in line with it and list every count that changed."""
    _start(spark)
    run = new_run_dir(spark, "repair_marts")
    history, lake = src.read_history(spark, root), src.read_lake(spark, root)
    activity, models = src.read_push_activity(spark, root), posixpath.join(run, "warehouse")
    _build_marts(spark, history, lake, activity, models)
    repaired = relayout.repair_lake(spark, lake, src.read_staging(spark, root), posixpath.join(run, "lake"))
    return replace_lake(spark, history, repaired, activity, models)


def rebuild_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """All stores and models built anew from the raw inputs; the new monthly language counts."""
    _start(spark)
    return _rebuild(spark, src.read_history(spark, root), src.read_pages(spark, root), src.read_messages(spark, root),
                    src.read_push_activity(spark, root), new_run_dir(spark, "rebuild_from_raw"))


# Pages and backfill.

def flatten_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per question item of the landed API pages, with its JSON."""
    _start(spark)
    return _flatten(src.read_pages(spark, root)).select("page_id", "run_id", "tag", "page", "position", "item")


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run and tag: pages, failures, unreadable bodies, items, paging end and quota."""
    _start(spark)
    return audits.page_fetch_audit(src.read_pages(spark, root))


def pending_backfill_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags with landed backfill pages that the ledger does not list as finished."""
    _start(spark)
    return audits.pending_backfill_tags(src.read_pages(spark, root),
                                        src.read_ledger(spark, src.table_path(root, "backfill_ledger")))


def validate_items_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every backfill item judged by the lenient rule."""
    _start(spark)
    items = _flatten(src.read_pages(spark, root).where(F.col("tag").isNotNull()), keep_variant=True)
    return validation.lenient_rule(items, "item_v", ["page_id", "position"])


def backfill_tags(spark: SparkSession, root: str) -> DataFrame:
    """Resumable backfill from landed pages into staging, then the bulk export of staging."""
    _start(spark)
    run = new_run_dir(spark, "backfill_tags")
    ledger = posixpath.join(run, "ledger")
    materialize(src.read_ledger(spark, src.table_path(root, "backfill_ledger")), ledger)
    return loads.backfill(spark, src.read_pages(spark, root), src.read_staging(spark, root),
                          posixpath.join(run, "staging"), ledger, posixpath.join(run, "quarantine"),
                          posixpath.join(run, "lake"))


def backfill_total(spark: SparkSession, root: str) -> DataFrame:
    """What the pending backfill comes to over all tags, in one row."""
    _start(spark)
    return loads.backfill_total(src.read_pages(spark, root),
                                src.read_ledger(spark, src.table_path(root, "backfill_ledger")),
                                src.read_staging(spark, root))


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """One message per item of the daily fetch pages, appended to a message folder."""
    _start(spark)
    folder = posixpath.join(new_run_dir(spark, "publish_messages"), "messages")
    pages = src.read_pages(spark, root).where(F.col("tag").isNull())
    publish(_flatten(pages), folder)
    return spark.read.parquet(folder).select("page_id", "position", "value")


def load_published_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish the items of the daily fetches, then load staging from the message folder alone."""
    _start(spark)
    run = new_run_dir(spark, "load_published_messages")
    folder = posixpath.join(run, "messages")
    publish(_flatten(src.read_pages(spark, root).where(F.col("tag").isNull())), folder)
    return msg_streams.stream_load_messages(
        spark, folder, src.read_staging(spark, root), posixpath.join(run, "staging"), posixpath.join(run, "rejects"),
        posixpath.join(run, "checkpoint"))


def daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Daily fetch pages to messages, new questions into staging, touched days into the lake."""
    _start(spark)
    run = new_run_dir(spark, "daily_ingest")
    return loads.daily_ingest(spark, src.read_pages(spark, root), src.read_staging(spark, root),
                              posixpath.join(run, "staging"), posixpath.join(run, "messages"),
                              posixpath.join(run, "quarantine"), posixpath.join(run, "lake"),
                              posixpath.join(run, "report"))


# The message log.

def _judged(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return validation.validate_messages_strict(src.read_messages(spark, root), extra)


def _would_add(spark: SparkSession, root: str) -> DataFrame:
    """Rows one load of the whole log would add to staging: first accepted versions of new ids."""
    accepted, _ = validation.split_rejects(_judged(spark, root, ("value",)))
    return loading.first_new_versions(accepted, src.read_staging(spark, root), ["received_at", "value"])


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every message, telling absent keys from nulls."""
    _start(spark)
    return _decode(src.read_messages(spark, root))


def validate_messages_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every message judged by the strict rule."""
    _start(spark)
    return _judged(spark, root)


def first_version_per_question(spark: SparkSession, root: str) -> DataFrame:
    """The first accepted version of each question in the message log."""
    _start(spark)
    accepted, _ = validation.split_rejects(_judged(spark, root, ("value",)))
    first = validation.first_per_id(accepted, ["received_at", "value"], carry=("message_id",))
    return first.select("id", "title", "creation_date", "tags", "score", "answer_count", "message_id",
                        "received_at")


def question_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each question in the message log and when it held."""
    _start(spark)
    return questions.question_versions(_judged(spark, root, ("publish_time", "value")))


def reload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages mended where their meaning is certain, and the questions loaded from them."""
    _start(spark)
    run = new_run_dir(spark, "reload_rejects")
    return loads.reload_rejects(spark, src.read_messages(spark, root), src.read_staging(spark, root),
                                posixpath.join(run, "staging"), posixpath.join(run, "quarantine"))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """What one load of the whole log would receive, accept, reject, insert and find duplicated."""
    _start(spark)
    return loading.load_report(_judged(spark, root), src.read_staging(spark, root))


def days_to_reexport(spark: SparkSession, root: str) -> DataFrame:
    """Creation days whose lake folders a load of the log would have to rewrite."""
    _start(spark)
    return loading.days_to_reexport(_would_add(spark, root), src.read_lake(spark, root))


def message_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per question: deliveries, message ids, distinct versions and first/last receipt."""
    _start(spark)
    return audits.message_redelivery_report(src.read_messages(spark, root))


def ingest_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per publishing day: messages, median and maximum lag after creation, and late arrivals."""
    _start(spark)
    return audits.ingest_lag_daily(_judged(spark, root, ("publish_time",)))


# Streams.  Each call is a fresh run with its own checkpoint and state folders.

def stream_load_messages(spark: SparkSession, root: str) -> DataFrame:
    """Drain the message log as a stream into staging; the rows it added."""
    _start(spark)
    run = new_run_dir(spark, "stream_load_messages")
    return msg_streams.stream_load_messages(
        spark, src.table_path(root, "queue_messages"), src.read_staging(spark, root),
        posixpath.join(run, "staging"), posixpath.join(run, "rejects"), posixpath.join(run, "checkpoint"))


def stream_daily_question_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct new questions per creation day, from the message stream."""
    _start(spark)
    run = new_run_dir(spark, "stream_daily_question_counts")
    return msg_streams.stream_daily_question_counts(
        spark, src.table_path(root, "queue_messages"), posixpath.join(run, "seen"),
        posixpath.join(run, "counts"), posixpath.join(run, "checkpoint"))


def stream_language_counts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Running monthly counts per language tag, from the message stream."""
    _start(spark)
    run = new_run_dir(spark, "stream_language_counts_monthly")
    return msg_streams.stream_language_counts_monthly(
        spark, src.table_path(root, "queue_messages"), posixpath.join(run, "seen"),
        posixpath.join(run, "counts"), posixpath.join(run, "checkpoint"))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each question published by the daily fetches reached the message log, and when."""
    _start(spark)
    run = new_run_dir(spark, "delivery_audit")
    return deliveries.delivery_audit(spark, src.table_path(root, "api_pages"), src.table_path(root, "queue_messages"),
                                     posixpath.join(run, "times"), posixpath.join(run, "checkpoint"))


def refresh_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every staged question with its newest known score and answer count."""
    _start(spark)
    run = new_run_dir(spark, "refresh_scores")
    return scores.refresh_scores(
        spark, src.read_staging(spark, root), src.read_pages(spark, root), src.table_path(root, "queue_messages"),
        posixpath.join(run, "seen"), posixpath.join(run, "questions"), posixpath.join(run, "checkpoint"))


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of rejected messages per reason, from the message stream."""
    _start(spark)
    run = new_run_dir(spark, "stream_reject_counts")
    return msg_streams.stream_reject_counts(
        spark, src.table_path(root, "queue_messages"), posixpath.join(run, "rejects"),
        posixpath.join(run, "counts"), posixpath.join(run, "checkpoint"))


def stream_dedup_push_events(spark: SparkSession, root: str) -> DataFrame:
    """Each activity event passed on once, from the event stream."""
    _start(spark)
    run = new_run_dir(spark, "stream_dedup_push_events")
    return push_streams.stream_dedup_push_events(
        spark, src.table_path(root, "push_events"), posixpath.join(run, "events"), posixpath.join(run, "checkpoint"))


def stream_push_counts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Pushes per month and repository, maintained from the event stream."""
    _start(spark)
    run = new_run_dir(spark, "stream_push_counts_monthly")
    return push_streams.stream_push_counts_monthly(
        spark, src.table_path(root, "push_events"), posixpath.join(run, "counts"), posixpath.join(run, "checkpoint"))
