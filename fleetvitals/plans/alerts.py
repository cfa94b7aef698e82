"""Queries on alert logs and alert reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetvitals.functions.times import DateRange
from fleetvitals.jobs import alert_export, alert_store, histories
from fleetvitals.models import impact
from fleetvitals.operators import alert_logs, alert_trends, catalog, estimates, reviews
from fleetvitals.plans import ALERTS_FROM, ALERTS_TO
from fleetvitals.session import scratch_folder
from fleetvitals.sources.fleet import Fleet


def _read_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet.at(spark, data_dir).table("alert_lines")


def _read_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_trends.deduplicate_events(
        alert_logs.notable_events(_read_alert_lines(spark, data_dir))
    )


def log_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert logs as numbered, stripped, non-blank lines."""
    return alert_logs.normalize_log_lines(_read_alert_lines(spark, data_dir))


def alert_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alert log lines into blocks under their timestamp line."""
    return alert_logs.alert_blocks(_read_alert_lines(spark, data_dir))


def alert_time_filter(
    spark: SparkSession, data_dir: str, start: str = ALERTS_FROM, end: str = ALERTS_TO
) -> DataFrame:
    """Return all log blocks in a date range, notable or not, to give context for an incident."""
    return alert_logs.blocks_in_date_range(
        _read_alert_lines(spark, data_dir), DateRange.parse(start, end)
    )


def alert_store_search(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    start: str = ALERTS_FROM,
    end: str = ALERTS_TO,
) -> DataFrame:
    """Return all log blocks in a date range from a persistent store, so that each log is parsed only once."""
    dest = dest or scratch_folder(spark, "alerts")
    date_range = DateRange.parse(start, end)
    return alert_store.stored_blocks(
        spark,
        dest,
        date_range,
        alert_store.store_blocks(_read_alert_lines(spark, data_dir), dest),
    )


def alert_notable_events(
    spark: SparkSession, data_dir: str, start: str = ALERTS_FROM, end: str = ALERTS_TO
) -> DataFrame:
    """Return the errors and warnings in a date range, excluding known noise."""
    return alert_logs.notable_events(
        _read_alert_lines(spark, data_dir), DateRange.parse(start, end)
    )


def alert_summary(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    start: str = ALERTS_FROM,
    end: str = ALERTS_TO,
) -> DataFrame:
    """Summarize the frequency and timing of recurring errors per instance in a date range, and export it as CSV."""
    dest = dest or scratch_folder(spark, "alerts")
    alert_export.export_alerts(
        _read_alert_lines(spark, data_dir), dest, DateRange.parse(start, end)
    )
    return alert_export.ALERT_SUMMARY.read(spark, dest)


def alert_history_merge(
    spark: SparkSession, data_dir: str, dest: str | None = None, since: str = ""
) -> DataFrame:
    """Merge overlapping logs into a deduplicated history table of notable events."""
    dest = dest or scratch_folder(spark, "history")
    incoming_lines = _read_alert_lines(spark, data_dir).where(col("snapshot") >= since)
    histories.merge_alert_history(alert_logs.notable_events(incoming_lines), dest)
    return histories.read_alert_history(spark, dest)


def alert_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fleet's error codes per month, including those suppressed by the ignore list."""
    return alert_trends.rank_error_codes(_read_alert_lines(spark, data_dir))


def alert_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert templates (messages with numbers masked) and how widespread each one is."""
    return alert_trends.alert_templates(_read_distinct_events(spark, data_dir))


def alert_template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group templates that differ by single words into families, so that each family needs only one rating."""
    return alert_trends.template_families(_read_distinct_events(spark, data_dir))


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of notable alerts per instance."""
    return alert_trends.alert_storms(_read_distinct_events(spark, data_dir))


def alert_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's manually edited review sheet, cleaned and graded by impact."""
    fleet = Fleet.at(spark, data_dir)
    bundles = catalog.list_bundles(fleet.table("bundle_files"))
    return reviews.review_report(
        bundles, fleet.table("topology"), fleet.table("alert_reviews")
    )


def alert_review_backlog(
    spark: SparkSession, data_dir: str, start: str = ALERTS_FROM, end: str = ALERTS_TO
) -> DataFrame:
    """Return each log's alerts with their latest applicable rating, or NEW if there is none."""
    events = alert_notable_events(spark, data_dir, start, end)
    return reviews.review_backlog(
        events, Fleet.at(spark, data_dir).table("alert_reviews")
    )


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent line patterns in the fleet's logs, as candidates for the ignore list."""
    return estimates.frequent_line_patterns(_read_alert_lines(spark, data_dir))


def alert_impact_classifier(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    score_from: str = "20250610",
) -> DataFrame:
    """Train an impact classifier on the reviews before snapshot `score_from`, save it, and score the remaining rows."""
    dest = dest or scratch_folder(spark, "models")
    review_rows = (
        Fleet.at(spark, data_dir)
        .table("alert_reviews")
        .where(col("message").isNotNull())
    )
    is_holdout = col("snapshot") >= score_from
    impact.save_model(impact.train(review_rows.where(~is_holdout)), dest)
    actual_level = reviews.impact_level(col("impact")).alias("actual_level")
    holdout_rows = review_rows.where(is_holdout).select(
        *reviews.SHEET, "row_no", actual_level, "message"
    )
    return impact.predict(holdout_rows, impact.load_model(spark, dest)).drop("message")
