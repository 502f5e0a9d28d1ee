"""Represent sets of files as DataFrames and process them on the executors.

A file set has one row per file. The content is either in storage (columns ``path`` and
``size_bytes``, as returned by :func:`list_files`) or inline (column ``content``).
Stored files are streamed, so they can be of any size, and only their metadata is shuffled.
"""

import io
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exists, lit, startswith
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.scratch import intermediate_folder, materialize
from trendlake.shipping import ship_package
from trendlake.sources import storage

TASK_BYTES = 128 << 20
_MIN_TASK_BYTES = 4 << 20
_OPEN_COST_BYTES = 128 << 10
_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000
_LISTING_SCHEMA = (
    "file_name string, path string, size_bytes bigint, modified_at timestamp"
)

Record = dict[str, Any]


def list_files(spark: SparkSession, folder: str, partitions: bool = False) -> DataFrame:
    """Snapshot a folder as a file set, optionally including its ``name=value`` partitions.

    Spark's file sources skip empty files and names that start with ``_`` or ``.``. Every
    delivered file has to be accounted for, so executors list the folder directly into a table.
    """
    folder = storage.resolve_uri(spark, folder)
    if not storage.exists(folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    dirs_df = spark.range(1, numPartitions=1).select(lit(folder).alias("path"))
    if partitions:
        partitions_df = flat_map_files(dirs_df, _list_partition_folders, "path string")
        dirs_df = dirs_df.union(partitions_df).repartition(
            spark.sparkContext.defaultParallelism
        )
    return materialize(
        flat_map_files(dirs_df, _list_folder_files, _LISTING_SCHEMA), "listing"
    )


def move_files(files_df: DataFrame, folder: str, target_folder: str) -> None:
    """Move files from ``folder`` to ``target_folder`` in parallel, preserving relative paths."""

    def move(file: Record) -> Iterator[Record]:
        storage.move_file(
            file["path"], target_folder + file["path"].removeprefix(folder)
        )
        yield file

    paths_df = files_df.select("path").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    flat_map_files(paths_df, move, "path string").write.save(
        format="noop", mode="overwrite"
    )


def check_no_input_overwrite(files_df: DataFrame, *folders: str) -> None:
    """Raise if a file set is read from folders that are about to be overwritten."""
    prefixes = tuple(f"{folder}/" for folder in folders)
    input_dirs = {posixpath.dirname(unquote(uri)) for uri in files_df.inputFiles()}
    resolved_dirs = (
        f"{storage.resolve_uri(files_df.sparkSession, path)}/" for path in input_dirs
    )
    has_overlap = any(path.startswith(prefixes) for path in resolved_dirs)
    if not has_overlap and "path" in files_df.columns:
        has_prefix = exists(
            lit(list(prefixes)), lambda prefix: startswith("path", prefix)
        )
        has_overlap = not files_df.where(has_prefix).isEmpty()
    if has_overlap:
        raise ValueError(f"Deliveries must be kept outside of {', '.join(folders)}.")


def estimate_task_count(
    spark: SparkSession, file_count: int, total_bytes: int | None
) -> int:
    """Estimate the number of tasks needed to read stored files from their count and total size.

    A listing is much smaller than the files it references, so Spark can't infer this itself.
    """
    cost = (total_bytes or 0) + file_count * _OPEN_COST_BYTES
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(cost / _MIN_TASK_BYTES)
    )
    return max(1, parallelism, math.ceil(cost / TASK_BYTES))


def estimate_file_set_task_count(files_df: DataFrame) -> int | None:
    """Return :func:`estimate_task_count` for a file set, or None if its content is inline."""
    if "path" not in files_df.columns:
        return None
    return estimate_task_count(
        files_df.sparkSession,
        *files_df.selectExpr("count(*)", "sum(size_bytes)").first(),
    )


def open_record(file: Record) -> BinaryIO:
    """Open one file of a file set, from either its storage path or its inline content."""
    return (
        storage.open_file(file["path"])
        if "path" in file
        else io.BytesIO(file["content"])
    )


def flat_map_files(
    files_df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row on the executors and return the records that it yields."""
    ship_package(files_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for record in func(file):
                    buffer.append(record)
                    buffered_bytes += len(record.get("content", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files_df.mapInArrow(process_partition, spark_schema)


def materialize_files(files_df: DataFrame) -> DataFrame:
    """Return the file set with storage paths, writing any inline content to scratch storage."""
    if "path" in files_df.columns:
        return files_df
    folder = intermediate_folder(files_df.sparkSession, "files")
    storage.make_folder(folder)

    def write_file(file: Record) -> Iterator[Record]:
        path = f"{folder}/{uuid.uuid4().hex}"
        content = file.pop("content")
        storage.write_file_atomically(path, io.BytesIO(content), drafts=folder)
        yield {**file, "path": path, "size_bytes": len(content)}

    schema = (
        f"{files_df.drop('content').schema.toDDL()}, path string, size_bytes bigint"
    )
    return materialize(flat_map_files(files_df, write_file, schema), "file-copies")


def _list_folder_files(folder: Record) -> Iterator[Record]:
    for entry in storage.entries_of(folder["path"]):
        if entry.is_file:
            yield {
                "file_name": entry.base_name,
                "path": f"{folder['path']}/{entry.base_name}",
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }


def _list_partition_folders(folder: Record) -> Iterator[Record]:
    for entry in storage.entries_of(folder["path"]):
        if entry.type == FileType.Directory and "=" in entry.base_name:
            yield {"path": f"{folder['path']}/{entry.base_name}"}
