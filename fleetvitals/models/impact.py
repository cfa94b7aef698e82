"""Predict an alert's impact level from the ratings on earlier review sheets.

The model is a table of counts: how often each message feature occurred with each level. Prediction
starts with a naive Bayes estimate over the words of the message. It is then updated with the ratings
of messages that share its prefix, which usually means the same error code, and of those that share
its template. Training takes one pass, the model grows with the vocabulary rather than the data, and
counts are exact, so the result is deterministic.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    get,
    inline,
    lit,
    log,
    lower,
    sha2,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from fleetvitals.functions.text import find_all, first_match, mask_digits
from fleetvitals.operators.reviews import IMPACT_LEVELS, impact_level, with_line_feeds
from fleetvitals.operators.skew import splittable_join
from fleetvitals.sources.versioned_table import VersionedTable

MODEL_TABLE = VersionedTable(
    "impact_model",
    "kind string, feature string, HIGH bigint, MEDIUM bigint, LOW bigint",
    lambda df: df.where(col("version") == df.agg(F.max("version")).scalar()),
    lookup_key=["feature"],
)

PREFIX_CHARS = 12
WORD_SMOOTHING = 0.1
# Weight of the prior estimate, as a pseudo-count of ratings, when updating it with each kind of feature.
PRIOR_WEIGHTS = {"opening": 1.5, "template": 4.0}


def _extract_features(message: Column) -> Column:
    def make_feature(kind: str, text: Column) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("feature"))

    template = mask_digits(with_line_feeds(message))
    words = array_distinct(find_all(lower(template), r"[\p{L}#_]+"))
    message_features = array(
        make_feature("any", lit("")),
        make_feature("opening", substring(message, 1, PREFIX_CHARS)),
        make_feature("template", template),
    )
    return concat(
        message_features, transform(words, lambda word: make_feature("word", word))
    )


def train(reviews: DataFrame) -> DataFrame:
    """Build the model by counting the ratings per impact level for every feature of the rated messages."""
    level = col("level")
    return (
        reviews.withColumn("level", impact_level(col("impact")))
        .where(col("message").isNotNull() & level.isNotNull())
        .select("level", inline(_extract_features(col("message"))))
        .groupBy("kind", "feature")
        .agg(*[count_if(level == name).alias(name) for name in IMPACT_LEVELS])
    )


def save_model(model: DataFrame, dest: str) -> None:
    """Save the model under `dest` as the latest version."""
    MODEL_TABLE.merge(model, dest)


def load_model(spark: SparkSession, dest: str) -> DataFrame:
    return MODEL_TABLE.read(spark, dest)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _aggregate_feature_stats(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Aggregate, per message and level, the counts of message-level features and the summed log counts of words."""
    kind = col("kind")

    def count_by_level(feature_kind: str) -> Column:
        return array(
            *[
                F.sum(when(kind == feature_kind, col(level)).otherwise(0))
                for level in IMPACT_LEVELS
            ]
        )

    def sum_log_counts(level: str) -> Column:
        # Sum as decimals for determinism: a sum of doubles depends on row order.
        term = (
            when(kind == "word", log(col(level) + WORD_SMOOTHING))
            .otherwise(0)
            .cast("decimal(12,9)")
        )
        return F.sum(term).cast("double")

    features = messages.select("message_id", inline(_extract_features(col("message"))))
    return (
        splittable_join(features, model, ["kind", "feature"])
        .groupBy("message_id")
        .agg(
            count_if(kind == "word").alias("n_words"),
            array(*map(sum_log_counts, IMPACT_LEVELS)).alias("word_logs"),
            *[count_by_level(name).alias(name) for name in ["any", *PRIOR_WEIGHTS]],
        )
    )


def _update_probabilities(estimates: DataFrame, kind: str) -> DataFrame:
    """Update `chances` with the rating counts for one kind of feature; more ratings give the prior less influence."""
    prior_weight = PRIOR_WEIGHTS[kind]

    def posterior(prior: Column, count: Column) -> Column:
        return (count + prior_weight * prior / _total(col("chances"))) / (
            _total(col(kind)) + prior_weight
        )

    return estimates.withColumn("chances", zip_with("chances", kind, posterior))


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_level` and `confidence` for each row's `message`; both are null for an empty model."""

    def log_score(word_logs: Column, n_rated: Column) -> Column:
        return when(
            n_rated > 0,
            word_logs - (col("n_words") - 1) * log(n_rated + WORD_SMOOTHING),
        )

    def relative_probability(score: Column) -> Column:
        return coalesce(exp(score - array_max("scores")), lit(0.0))

    df = df.withColumn("message_id", sha2("message", 256))
    word_estimates = (
        _aggregate_feature_stats(df.select("message_id", "message").distinct(), model)
        .withColumn("scores", zip_with("word_logs", "any", log_score))
        .withColumn("chances", transform("scores", relative_probability))
    )
    confidence = array_max("chances")
    best_level = first_match(
        (get("chances", i) == confidence, level)
        for i, level in enumerate(IMPACT_LEVELS)
    )
    predictions = reduce(_update_probabilities, PRIOR_WEIGHTS, word_estimates).select(
        "message_id",
        best_level.alias("predicted_level"),
        F.round(confidence, 6).alias("confidence"),
    )
    return splittable_join(df, predictions, ["message_id"], "left").drop("message_id")
