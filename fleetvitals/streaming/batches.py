"""Shared micro-batch utilities for the streaming jobs.

Data may arrive months late and must still be counted, so no watermark could ever evict state. The
jobs therefore keep their state in Parquet tables rather than in Spark's state store, and every
write is idempotent, so replaying a batch after a restart is safe.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.sources.folders import has_data_files
from fleetvitals.sources.formats import WRITE_OPTIONS
from fleetvitals.sources.schemas import column_names, empty_dataframe


def start_foreach_batch(
    stream: DataFrame,
    dest: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that runs at `trigger_interval` (e.g. '5 minutes'), or with `availableNow` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{dest}/checkpoints/{name}"
    )
    return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class BatchLog:
    """A table under `root/name/batch=N` with one partition per batch. A replayed batch overwrites its own partition."""

    name: str
    schema: str

    def append(self, df: DataFrame, root: str, batch_id: int) -> None:
        """Write one batch to its partition."""
        (
            df.select(*column_names(self.schema), lit(batch_id).alias("batch"))
            .write.options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS["parquet"])
            .parquet(f"{root}/{self.name}", mode="overwrite", partitionBy="batch")
        )

    def read(
        self, spark: SparkSession, root: str, batch_id: int | None = None
    ) -> DataFrame:
        """Read all batches, or only `batch_id` without listing other partitions. Includes the `batch` column."""
        table_path = f"{root}/{self.name}"
        schema = f"{self.schema}, batch bigint"
        read_path = table_path if batch_id is None else f"{table_path}/batch={batch_id}"
        if not has_data_files(spark, read_path):
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema).option("basePath", table_path).parquet(read_path)
        )
