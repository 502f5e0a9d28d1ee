"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trendlake.sources import storage

_process_temp_dirs: list[str] = []
_scoped_temp_dirs: ContextVar[list[str]] = ContextVar(
    "intermediates", default=_process_temp_dirs
)


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The URI of an unused folder under ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not runs_locally(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _local_root()
    return f"{storage.resolve_uri(spark, root)}/trendlake/{prefix}-{uuid.uuid4().hex}"


def intermediate_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_folder` that is deleted by :func:`release_intermediates` or at exit."""
    folder = new_folder(spark, prefix)
    _scoped_temp_dirs.get().append(folder)
    return folder


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to an :func:`intermediate_folder` and read it back to truncate its lineage.

    Unlike a cache, the copy survives executor loss and gives the optimizer accurate size
    statistics, so it is broadcast only if it is small.
    """
    spark = df.sparkSession
    folder = intermediate_folder(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@atexit.register
def release_intermediates() -> None:
    """Delete the current scope's intermediate folders, invalidating DataFrames that read them."""
    temp_dirs = _scoped_temp_dirs.get()
    while temp_dirs:
        with contextlib.suppress(OSError):
            filesystem, path = storage.get_filesystem_and_path(temp_dirs.pop())
            filesystem.delete_dir(path)


@contextlib.contextmanager
def scoped_intermediates() -> Iterator[None]:
    """Delete the intermediate folders created in a block on exit, e.g. after a micro-batch."""
    token = _scoped_temp_dirs.set([])
    try:
        yield
    finally:
        release_intermediates()
        _scoped_temp_dirs.reset(token)


@functools.cache
def _local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="trendlake-")
