"""DataFrame and column helpers shared by the corpus operators."""

import os
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    forall,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from fleetvitals.llm.arrays import TEXT_BYTES, slice_texts_by_bytes
from fleetvitals.sources.staging import Staging

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the `text` column as binary, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a sort key that orders documents by id, nulls last, with a text hash as the tiebreaker."""
    return struct(
        coalesce(doc_id(), lit(2**63 - 1)).alias("id"), xxhash64("text").alias("check")
    )


def alias_passthrough_columns(docs_df: DataFrame) -> list[Column]:
    """Alias all columns to positional names so that they cannot collide with an operator's intermediate columns."""
    return [
        col(f"`{name.replace('`', '``')}`").alias(f"_{i}")
        for i, name in enumerate(docs_df.columns)
    ]


def restore_columns_with_text(docs_df: DataFrame, text: Column) -> list[Column]:
    """Undo `alias_passthrough_columns`, replacing `text` and recomputing `n_chars` if that column exists."""
    replacements = {"text": text, "n_chars": length(text)}
    return [
        (
            replacements[field.name].cast(field.dataType)
            if field.name in replacements
            else col(f"_{i}")
        ).alias(field.name)
        for i, field in enumerate(docs_df.schema)
    ]


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers. The result is never null."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(sizes: Column) -> Column:
    """Return the prefix sums of an integer array using a Hillis-Steele scan. Appending to an array would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return let(sizes.cast("array<bigint>"), scan)


def bounded_sample(
    df: DataFrame, key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most `sample_size` of `total_rows` rows by hashing `key`, so partitioning does not affect the result."""
    key_hash = xxhash64(key)
    return (
        df.where(pmod(key_hash, lit(max(total_rows, 1))) < 2 * sample_size)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def with_arrow_batch_limit(docs_df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB unless a size is already configured, and return `docs_df` unchanged.

    With Spark's 64 MB default, every task would hold several times that amount in off-heap memory.
    """
    if not docs_df.sparkSession.conf.get(BATCH_BYTES_SETTING, None):
        docs_df.sparkSession.conf.set(BATCH_BYTES_SETTING, "4m")
    return docs_df


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = TEXT_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to text in chunks of about `max_bytes`. The input must have no nulls."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in slice_texts_by_bytes(texts, max_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code via cloudpickle. Each Python worker reuses its copy and caches across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def lean_staging(spark: SparkSession) -> Iterator[Staging]:
    """Yield a `Staging` with shuffle cleanup on, so each step's shuffle files are deleted once its table is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with Staging(spark) as stage:
            yield stage
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
