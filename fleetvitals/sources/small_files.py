"""Write a table with a large number of small files to a mounted directory, using Spark's `partitionBy` layout.

On a mounted file system, Hadoop without its native library spawns a process for every file and directory it creates,
which takes far longer than writing a few rows. Instead, Spark partitions, sorts and formats the rows, and each task
streams them directly to files.

Within a task, the rows of each output partition must be contiguous. Files are committed by atomic rename, and a retried
task reuses the same file names. If rows are sorted across tasks, a partition shared by several tasks becomes visible
only after all tasks have finished.
"""

import os
import re
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# The directory name Spark's writers use for a null or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_FileWriter = Callable[[BinaryIO, Iterator[pa.RecordBatch]], None]


def write_lines(
    rows: DataFrame,
    table: str,
    folders: Sequence[str],
    line: Column,
    suffix: str,
    heading: str | None = None,
) -> None:
    """Append each row's `line` to the mounted directory `table` as new text files, with `heading` as optional header."""
    terminated_line = concat_ws("", line, lit("\n")).cast("binary").alias("line")
    header_bytes = b"" if heading is None else f"{heading}\n".encode()
    _write(
        rows.select(*folders, terminated_line),
        table,
        folders,
        suffix,
        partial(_write_text_file, header_bytes),
    )


def write_parquet(rows: DataFrame, table: str, folders: Sequence[str]) -> None:
    """Append `rows` to the mounted directory `table` as new Parquet files, partitioned by the `folders` columns."""
    _write(rows, table, folders, "parquet", _write_parquet_file)


def _write(
    rows: DataFrame, table: str, folders: Sequence[str], suffix: str, fill: _FileWriter
) -> None:
    os.makedirs(table, exist_ok=True)
    task = partial(_write_task, table, list(folders), f"{uuid.uuid4()}.{suffix}", fill)
    for temp_path, final_path in rows.mapInArrow(
        task, "hidden string, name string"
    ).collect():
        os.replace(temp_path, final_path)
    Path(table, "_SUCCESS").touch()


def _write_task(
    table: str,
    folders: list[str],
    ending: str,
    fill: _FileWriter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one file per output partition.

    Other tasks may share the first and last partitions, so those files are returned for the driver to commit.
    """
    written_files = []
    for partition_values, slices in groupby(
        _split_by_partition(batches, folders), itemgetter(0)
    ):
        partition_dir = "/".join(
            [table, *map(_partition_dir_name, folders, partition_values)]
        )
        temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
        os.makedirs(partition_dir, exist_ok=True)
        with open(temp_path, "xb") as file:
            fill(file, map(itemgetter(1), slices))
        written_files.append(
            {
                "hidden": temp_path,
                "name": f"{partition_dir}/part-{TaskContext.get().partitionId():05}-{ending}",
            }
        )
    if len({file["name"] for file in written_files}) < len(written_files):
        raise ValueError(f"the rows of a folder of {table} are not consecutive")
    for file in written_files[1:-1]:
        os.replace(file["hidden"], file["name"])
    if written_files:
        yield pa.RecordBatch.from_pylist(written_files[:1] + written_files[1:][-1:])


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], folders: list[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Yield (partition values, data columns) for each contiguous slice of rows with equal values in `folders`."""
    for batch in filter(len, batches):
        keys = [batch[name].cast(pa.string()).fill_null("") for name in folders]
        key_changed = reduce(pc.or_, [pc.not_equal(key[1:], key[:-1]) for key in keys])
        starts = [
            0,
            *(index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()),
        ]
        data_batch = batch.drop_columns(folders)
        for start, stop in pairwise([*starts, len(batch)]):
            yield [key[start].as_py() for key in keys], data_batch[start:stop]


def _partition_dir_name(key: str, value: str) -> str:
    escaped = re.sub(
        PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{key}={escaped or DEFAULT_PARTITION_NAME}"


def _write_text_file(
    start: bytes, file: BinaryIO, runs: Iterator[pa.RecordBatch]
) -> None:
    file.write(start)
    for batch in runs:
        file.writelines(batch["line"].to_numpy(zero_copy_only=False))


def _write_parquet_file(file: BinaryIO, runs: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(runs)
    with pq.ParquetWriter(file, first_batch.schema, store_schema=False) as writer:
        writer.write_batch(first_batch)
        for batch in runs:
            writer.write_batch(batch)
