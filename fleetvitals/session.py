"""Spark session defaults and the shared scratch directory for intermediate data."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock, RLock

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

DEFAULT_SETTINGS = {
    # Adaptive query execution is required to split joins skewed by a hot site or database at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every expression costs more than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single health check generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A per-session class loader recompiles every generated class and resolves its imports remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

_LISTING_LOCK = Lock()
_active_listings: Counter[SparkSession] = Counter()
_SCAN_LOCK = RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("fleetvitals").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not spark.conf.get(LISTING_TASKS_SETTING, None):
        # By default, partition discovery runs one task per site, and task startup costs more than the listing.
        spark.conf.set(
            LISTING_TASKS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
    return spark


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery parallelism as `build_session` does, unless it is already configured."""
    with _LISTING_LOCK:
        if overridden := spark in _active_listings or not spark.conf.get(
            LISTING_TASKS_SETTING, None
        ):
            _active_listings[spark] += 1
            spark.conf.set(
                LISTING_TASKS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
            )
    try:
        yield
    finally:
        if overridden:
            with _LISTING_LOCK:
                _active_listings[spark] -= 1
                if not _active_listings[spark]:
                    del _active_listings[spark]
                    spark.conf.unset(LISTING_TASKS_SETTING)


@contextmanager
def smaller_scan_tasks(spark: SparkSession, factor: int) -> Iterator[None]:
    """Temporarily divide the maximum file scan partition size by `factor`. Concurrent callers block on a lock."""
    with _SCAN_LOCK:
        previous_setting = spark.conf.get(SCAN_BYTES_SETTING, None)
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        spark.conf.set(SCAN_BYTES_SETTING, max(1, max_partition_bytes // factor))
        try:
            yield
        finally:
            if previous_setting is None:
                spark.conf.unset(SCAN_BYTES_SETTING)
            else:
                spark.conf.set(SCAN_BYTES_SETTING, previous_setting)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Name a fresh folder that every executor can reach, under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetvitals-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{name}-{uuid.uuid4().hex}"
