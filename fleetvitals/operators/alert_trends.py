"""Analyze alerts across snapshots and the fleet: error codes, message templates, template families and storms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    transform,
    trunc,
    xxhash64,
)

from fleetvitals.functions.text import find_all, mask_digits
from fleetvitals.functions.times import epoch_seconds, seconds_interval
from fleetvitals.operators.alert_logs import (
    DEFAULT_RULE,
    NotableRule,
    alert_blocks,
    filter_by_time,
)
from fleetvitals.operators.graphs import connected_components
from fleetvitals.operators.skew import chunk_number, splittable_join
from fleetvitals.sources.staging import Staging, materialize

SOURCE_KEY = ["site", "instance_name"]
# Successive logs of an instance overlap; these columns are the deduplication key for events across them.
EVENT_KEY = [*SOURCE_KEY, "ts_text", "message", "ts"]

_ERROR_CODE_PATTERN = "(?i)ORA-0*([0-9]+)"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events that appear in overlapping logs."""
    return events.select(*EVENT_KEY).distinct()


def rank_error_codes(lines: DataFrame, rule: NotableRule = DEFAULT_RULE) -> DataFrame:
    """Rank error codes by monthly event count, and count the events suppressed by `rule`'s ignore strings."""
    message = col("message")
    events = deduplicate_events(
        filter_by_time(alert_blocks(lines).where(message.rlike(_ERROR_CODE_PATTERN)))
    )
    code = concat(
        lit("ORA-"), lpad("number", greatest(length("number"), lit(5)), lit("0"))
    )
    counts = materialize(
        events.select(
            "site",
            trunc(col("ts").cast("date"), "month").alias("month"),
            rule.is_ignored(message).alias("is_hidden"),
            explode(array_distinct(find_all(message, _ERROR_CODE_PATTERN, 1))).alias(
                "number"
            ),
        )
        .groupBy("month", code.alias("code"))
        .agg(
            count("*").alias("n_events"),
            count_distinct("site").alias("n_sites"),
            count_if("is_hidden").alias("n_hidden"),
        )
    )
    # Rank distinct counts: a month may have any number of codes, but n events give fewer than sqrt(2n) distinct counts.
    preceding_window = (
        Window.partitionBy("month")
        .orderBy(desc("n_events"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        counts.groupBy("month", "n_events")
        .agg(count("*").alias("n_codes"))
        .select(
            "month",
            "n_events",
            (coalesce(F.sum("n_codes").over(preceding_window), lit(0)) + 1).alias(
                "code_rank"
            ),
        )
    )
    return splittable_join(counts, ranks, ["month", "n_events"]).select(
        *counts.columns, "code_rank"
    )


def alert_templates(events: DataFrame) -> DataFrame:
    """Group deduplicated events that differ only in numbers into templates, with counts and time range for each."""
    per_site_and_message = events.groupBy("site", "message").agg(
        count("*").alias("n_events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_site_and_message.groupBy(
        mask_digits(col("message")).alias("template")
    ).agg(
        F.sum("n_events").alias("n_events"),
        count_distinct("message").alias("n_messages"),
        count_distinct("site").alias("n_sites"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("message").alias("example"),
    )


def _one_word_diff_edges(templates: DataFrame, min_words: int) -> DataFrame:
    """Return edges that connect templates differing in at most one word.

    Each template gets a 128-bit leave-one-out fingerprint per word position: the XOR of all word hashes
    with that word's hash XORed back out, so the cost is linear in template length. Templates that share
    a fingerprint are each linked to the smallest node among them, which avoids pairwise edges.
    """
    hash_cols = ["high_bits", "low_bits"]

    def hash_word(hash_col: str, position: Column, word: Column) -> Column:
        return xxhash64(lit(hash_col), position, word)

    def hash_all_words(hash_col: str) -> Column:
        hashes = transform(
            "words", lambda word, position: hash_word(hash_col, position, word)
        )
        return aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))

    def hash_other_words(hash_col: str) -> Column:
        return col(hash_col).bitwiseXOR(
            hash_word(hash_col, col("position"), col("word"))
        )

    fingerprint_key = ["position", "n_words", *hash_cols]
    fingerprints = (
        templates.select("node", find_all(col("template"), r"[^ \t\n]+").alias("words"))
        .withColumns(
            {
                "n_words": size("words"),
                **{hash_col: hash_all_words(hash_col) for hash_col in hash_cols},
            }
        )
        .where(col("n_words") >= min_words)
        .select(
            "node",
            "n_words",
            *hash_cols,
            posexplode_outer("words").alias("position", "word"),
        )
        .withColumns({hash_col: hash_other_words(hash_col) for hash_col in hash_cols})
        .drop("word")
    )
    shared_fingerprints = (
        fingerprints.groupBy(*fingerprint_key)
        .agg(F.min("node").alias("parent"), count("*").alias("n_members"))
        .where(col("n_members") > 1)
    )
    return splittable_join(fingerprints, shared_fingerprints, fingerprint_key).where(
        col("node") != col("parent")
    )


def template_families(events: DataFrame, min_words: int = 4) -> DataFrame:
    """Group the templates of deduplicated events into families: connected components of one-word differences."""
    counts = events.groupBy(mask_digits(col("message")).alias("template")).agg(
        count("*").alias("n_events")
    )
    # Materialize so the generated node IDs stay stable if later stages are recomputed.
    templates = materialize(counts.withColumn("node", monotonically_increasing_id()))
    components = connected_components(_one_word_diff_edges(templates, min_words))
    members = templates.join(components, "node", "left").withColumn(
        "root", coalesce("parent", "node")
    )
    families = members.groupBy("root").agg(
        F.min("template").alias("family"),
        count("*").alias("family_size"),
        F.sum("n_events").alias("family_events"),
    )
    return splittable_join(members.select("root", "template"), families, ["root"]).drop(
        "root"
    )


def alert_storms(
    events: DataFrame, max_gap_seconds: int = 600, min_events: int = 5
) -> DataFrame:
    """Sessionize deduplicated events into bursts per instance, with their time range and most frequent message.

    Events in the same time bucket of width `max_gap_seconds` always belong to the same burst, so the
    per-instance window processes one row per bucket rather than one per event.
    """
    time_bucket = chunk_number(epoch_seconds(col("ts")), max_gap_seconds).alias("slot")
    with Staging(events.sparkSession) as stage:
        bursts = _aggregate_bursts(
            stage(events.select(*SOURCE_KEY, time_bucket, "message", "ts")),
            max_gap_seconds,
        )
        return materialize(bursts.where(col("n_events") >= min_events))


def _aggregate_bursts(events: DataFrame, max_gap_seconds: int) -> DataFrame:
    bucket_key = [*SOURCE_KEY, "slot"]
    burst_key = [*SOURCE_KEY, "burst"]
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_events").alias("n_events"),
    ]
    bucketed = events.selectExpr(
        *bucket_key, "message", "ts AS start_ts", "ts AS end_ts", "1 AS n_events"
    )
    bucket_window = Window.partitionBy(*SOURCE_KEY).orderBy("slot")
    bursts = (
        bucketed.groupBy(*bucket_key)
        .agg(*agg_exprs)
        .withColumn(
            "after_pause",
            col("start_ts")
            > lag("end_ts").over(bucket_window) + seconds_interval(max_gap_seconds),
        )
        .select(*bucket_key, count_if("after_pause").over(bucket_window).alias("burst"))
    )
    return (
        splittable_join(bucketed, bursts, bucket_key)
        .groupBy(*burst_key, "message")
        .agg(*agg_exprs)
        .groupBy(*burst_key)
        .agg(
            *agg_exprs,
            count("*").alias("n_messages"),
            F.min(struct(-col("n_events"), "message"))["message"].alias("top_message"),
        )
        .drop("burst")
    )
