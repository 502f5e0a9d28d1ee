"""Save and load tables in any file format that Spark supports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlake.session import LISTING_PARALLELISM_KEY, temporary_settings

# By default, Spark's text formats trim whitespace, truncate timestamps to milliseconds and
# normalize line endings.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "json": _LOSSLESS_TIMESTAMP_OPTIONS,
    "csv": {**_LOSSLESS_TIMESTAMP_OPTIONS, **_LOSSLESS_CSV_OPTIONS, "quoteAll": "true"},
}
_READ_OPTIONS = {
    "json": {"timeZone": "UTC"},
    "csv": {
        **_LOSSLESS_CSV_OPTIONS,
        "timeZone": "UTC",
        "multiLine": "true",
        "enforceSchema": "false",
    },
}

# save_table options for full exports of large tables. Gzip is the text codec every reader
# supports, but it isn't splittable, so the number of records per file is capped.
COMPRESSION_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "orc": {"compression": "zstd"},
    "json": {
        "compression": "gzip",
        "zlib.compress.level": "THREE",
        "maxRecordsPerFile": "500000",
    },
}

# Each partition needs its own file, so even small writes benefit from using all cores.
PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def save_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    **options: str,
) -> None:
    """Overwrite the table at ``path`` with ``rows``. Write errors propagate to the caller.

    With ``keep_other_partitions``, only the partitions present in ``rows`` are overwritten.
    """
    with temporary_settings(
        rows.sparkSession, PARTITIONED_WRITE_CONF if partition_by else {}
    ):
        rows.write.save(
            path,
            format=file_format,
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
            **{**_WRITE_OPTIONS.get(file_format, {}), **options},
        )


def load_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read the table at ``path``. Pass ``schema`` to skip schema inference."""
    options = {**_READ_OPTIONS.get(file_format, {}), **options}
    with temporary_settings(
        spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.load(path, format=file_format, schema=schema, **options)


def save_and_load(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back to avoid recomputation."""
    save_table(rows, path)
    return load_table(rows.sparkSession, path, schema=rows.schema)
