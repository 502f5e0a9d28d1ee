"""The staging zone: cleaned rows partitioned by source file, stored as Parquet or CSV.

A source file name may be too long for a directory name, so the partition key is a prefix plus a
hash, and the full name is stored in a column. Batch and streaming jobs share the zone, with one
writer at a time. Entries prefixed with ``_`` are internal job state and are ignored by readers.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    floor,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.operators.relational import aliased_exprs
from trendlake.schema import (
    EXTRA_FIELDS,
    EXTRA_FIELDS_TYPE,
    FIELDS,
    STAGED_COLUMNS,
    STAGED_SCHEMA,
    STAGED_TYPES,
)
from trendlake.scratch import materialize, scoped_intermediates
from trendlake.session import temporary_settings
from trendlake.shipping import ship_package
from trendlake.sources import parquet_files, raw_csv, storage
from trendlake.sources.csv_pieces import split_csv_files
from trendlake.sources.files import (
    Record,
    flat_map_files,
    list_files,
    move_files,
    open_record,
    estimate_file_set_task_count,
)
from trendlake.sources.journal import WriteAheadJournal
from trendlake.sources.tables import PARTITIONED_WRITE_CONF, load_table, save_table

TARGET_FILE_BYTES = 128 << 20

_SOURCE_KEY_EXPR = (
    "regexp_replace(left(source_file, 40), '[^A-Za-z0-9._-]', '_')"
    " || '-' || left(sha2(source_file, 256), 32)"
)
_STORED_COLUMNS = (*STAGED_COLUMNS, EXTRA_FIELDS)
_STORED_SCHEMA = (
    f"{STAGED_SCHEMA}, {EXTRA_FIELDS} {EXTRA_FIELDS_TYPE}, source_key string"
)
_CSV_HEADER = (",".join(f'"{name}"' for name in _STORED_COLUMNS) + "\n").encode()
_MERGE_PLAN_SCHEMA = "source_key string, part bigint, path string, size_bytes bigint"
# Concurrent writers let a task write a few large sources without sorting and spilling them.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def write_staging(rows: DataFrame, zone: str, file_format: str = "parquet") -> None:
    """Overwrite the entire zone with ``rows``. This also clears the job state stored in it."""
    save_table(
        _rebalance_by_source(rows, file_format), zone, file_format, ["source_key"]
    )


def replace_sources(
    rows: DataFrame,
    zone: str,
    delivered_sources: DataFrame | None = None,
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions of the sources in ``rows``, leaving all others untouched.

    ``delivered_sources`` holds distinct ``source_file`` values to replace even if they have no
    data in ``rows``. Spark only overwrites partitions that it writes to, so each of these sources
    also gets a marker row with a null date, which :func:`read_staging` filters out.
    """
    if delivered_sources is not None:
        rows = rows.unionByName(
            delivered_sources.select("source_file"), allowMissingColumns=True
        )
    zone = _begin_change(rows.sparkSession, zone)
    partitioned_df = _rebalance_by_source(rows, file_format)
    with scoped_intermediates():
        if file_format == "parquet":
            overwrite_df = _add_new_sources(partitioned_df, zone)
            if overwrite_df.isEmpty():
                return
            partitioned_df = overwrite_df.hint("rebalance", "source_key")
        save_table(
            partitioned_df,
            zone,
            file_format,
            ["source_key"],
            keep_other_partitions=True,
        )


def append_staging(rows: DataFrame, zone: str, label: str) -> bool:
    """Append ``rows`` to a Parquet zone once per ``label``. Return whether they were computed.

    The rows are written to a temporary directory, then tasks move the files into place. A retry
    is idempotent: it only moves files left behind by an interrupted run.
    """
    spark = rows.sparkSession
    zone = _begin_change(spark, zone)
    temp_dir = f"{zone}/_appends/{label}"
    is_new = not storage.exists(f"{temp_dir}.json")
    if is_new:
        write_staging(rows, temp_dir)
        storage.write_json(f"{temp_dir}.json", "drafted")
    with scoped_intermediates():
        move_files(
            _list_data_files(spark, temp_dir, with_checksums=True), temp_dir, zone
        )
    return is_new


def compact_staging(
    spark: SparkSession, zone: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each partition of a Parquet zone that has more files than its size requires.

    Row contents and other partitions are unchanged. Merged files compress better, so compaction
    repeats until no partition qualifies. Only file paths are shuffled: the files are copied to
    the journal, and each task merges the copies for its assigned ``part`` values.
    """
    zone = storage.resolve_uri(spark, zone)
    journal = _create_compaction_journal(spark, zone)
    journal.finish()
    with scoped_intermediates():
        while not (plan := _plan_compaction(spark, zone, target_bytes)).isEmpty():
            back_up = partial(_back_up_file, journal.attachments)
            journal.rewrite(
                flat_map_files(
                    plan.repartition(estimate_file_set_task_count(plan)),
                    back_up,
                    _MERGE_PLAN_SCHEMA,
                )
            )


def read_staging(
    spark: SparkSession,
    zone: str,
    file_format: str = "parquet",
    extra_fields: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read all staged rows into one DataFrame. Columns are matched by name in both formats.

    Args:
        extra_fields: also return source columns beyond the twelve standard fields.
        infer_types: let Spark infer the schema, at the cost of an extra pass over CSV files.
    """
    if infer_types:
        df = load_table(spark, zone, file_format, inferSchema="true")
    elif file_format == "csv":
        df = _read_csv(spark, zone)
        df = df.withColumn(EXTRA_FIELDS, from_json(EXTRA_FIELDS, EXTRA_FIELDS_TYPE))
    else:
        df = load_table(spark, zone, file_format, _STORED_SCHEMA)
    columns = _STORED_COLUMNS if extra_fields else STAGED_COLUMNS
    return df.where("trending_date IS NOT NULL").selectExpr(*columns)


def count_files_per_source(spark: SparkSession, zone: str) -> DataFrame:
    """Return a snapshot of the number of data ``files`` per ``source_file``."""
    file_count = aliased_exprs(files="count(DISTINCT _metadata.file_path)")
    return materialize(
        read_staging(spark, zone).groupBy("source_file").agg(*file_count), "file-counts"
    )


def read_change_token(spark: SparkSession, zone: str) -> str | None:
    """Return a token that changes on every incremental write, even an interrupted one."""
    return storage.read_json_if_exists(
        f"{storage.resolve_uri(spark, zone)}/_last_change"
    )


def _begin_change(spark: SparkSession, zone: str) -> str:
    zone = storage.resolve_uri(spark, zone)
    _create_compaction_journal(spark, zone).finish()
    storage.write_json(f"{zone}/_last_change", uuid.uuid4().hex)
    return zone


def _rebalance_by_source(rows: DataFrame, file_format: str) -> DataFrame:
    extra_columns = [name for name in rows.columns if name not in _STORED_COLUMNS]
    pairs = [
        struct(lit(name), col(f"`{name}`").cast("string")) for name in extra_columns
    ]
    extras = array(*pairs).cast(EXTRA_FIELDS_TYPE)
    if EXTRA_FIELDS in rows.columns:
        extras = concat(EXTRA_FIELDS, extras)
    output_df = rows.withColumn(
        EXTRA_FIELDS, to_json(extras) if file_format == "csv" else extras
    )
    keyed_df = output_df.selectExpr(
        *_STORED_COLUMNS, f"{_SOURCE_KEY_EXPR} AS source_key"
    )
    # Rebalancing writes a small source to one file and splits a very large one across tasks.
    return keyed_df.hint("rebalance", "source_key")


def _add_new_sources(partitioned_df: DataFrame, zone: str) -> DataFrame:
    """Stage the sources that have no partition yet, and return the rows of existing sources.

    For a small source, file operations dominate the cost of an overwrite, and a new source has
    nothing to overwrite. Tasks write temporary files, and only successful tasks' files are
    committed. A partition left by an interrupted run is overwritten like any other.
    """
    spark = partitioned_df.sparkSession
    ship_package(spark)
    storage.make_folder(f"{zone}/_drafts")
    sorted_df = partitioned_df.sortWithinPartitions("source_key").selectExpr(
        "*", "string(NULL) AS draft"
    )
    result_df = sorted_df.mapInArrow(
        partial(_write_new_source_drafts, zone), sorted_df.schema.toNullable()
    )
    with temporary_settings(spark, PARTITIONED_WRITE_CONF):
        result_df = materialize(result_df, "drafted")
    temp_files = result_df.where("draft IS NOT NULL").select("source_key", "draft")
    temp_files = temp_files.repartition(spark.sparkContext.defaultParallelism)
    committed_files = flat_map_files(
        temp_files, partial(_commit_draft_file, zone), "draft string"
    )
    committed_files.write.save(format="noop", mode="overwrite")
    return result_df.where("draft IS NULL").drop("draft")


def _write_new_source_drafts(
    zone: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each new source to a temporary file and yield one row with its name in ``draft``.

    Rows of existing sources pass through unchanged.
    """

    def get_group_key(rows: pa.RecordBatch) -> tuple[str | None, pa.Schema]:
        return rows["source_key"][0].as_py(), rows.schema

    for (key, schema), source_batches in groupby(
        _split_batches_by_source(batches), get_group_key
    ):
        if key is None or storage.exists(f"{zone}/source_key={key}"):
            yield from source_batches
            continue
        name = f"part-{uuid.uuid4().hex}.parquet"
        file_schema = pa.schema(map(schema.field, _STORED_COLUMNS))
        parquet_files.write_batches(
            f"{zone}/_drafts/{name}", file_schema, source_batches
        )
        yield pa.RecordBatch.from_pylist([{"source_key": key, "draft": name}], schema)


def _split_batches_by_source(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at source boundaries. The input must be sorted by ``source_key``."""
    for batch in batches:
        start = 0
        for count in batch["source_key"].value_counts().field("counts").to_pylist():
            yield batch.slice(start, count)
            start += count


def _commit_draft_file(zone: str, file: Record) -> Iterator[Record]:
    name = file["draft"]
    storage.move_file(
        f"{zone}/_drafts/{name}", f"{zone}/source_key={file['source_key']}/{name}"
    )
    yield file


def _list_data_files(
    spark: SparkSession, zone: str, with_checksums: bool = False
) -> DataFrame:
    hidden_prefixes = "_" if with_checksums else "_."
    return list_files(spark, zone, partitions=True).where(
        f"file_name NOT RLIKE '^[{hidden_prefixes}]'"
    )


def _plan_compaction(spark: SparkSession, zone: str, target_bytes: int) -> DataFrame:
    """Return the files of partitions that need compaction, each assigned to an output ``part``."""
    key_expr = "regexp_extract(path, '/source_key=([^/]+)/[^/]+$')"
    files = (
        _list_data_files(spark, zone)
        .select("*", *aliased_exprs(source_key=key_expr))
        .where("source_key <> ''")
    )
    source_window = Window.partitionBy("source_key")
    total_bytes = F.sum("size_bytes").over(source_window)
    byte_offset = F.sum("size_bytes").over(source_window.orderBy("path")) - col(
        "size_bytes"
    )
    num_parts = ceil(total_bytes / target_bytes)
    assigned_files = files.withColumns(
        {
            "part": floor(byte_offset / (total_bytes + 1) * num_parts),
            "is_due": F.count("*").over(source_window) > num_parts,
        }
    )
    plan = assigned_files.where("is_due").select(
        "source_key", "part", "path", "size_bytes"
    )
    return materialize(plan, "merge-plan")


def _back_up_file(folder: str, file: Record) -> Iterator[Record]:
    backup_path = f"{folder}/{uuid.uuid4().hex}"
    storage.make_folder(folder)
    with open_record(file) as source:
        storage.write_file_atomically(backup_path, source, drafts=folder)
    # Fail fast on an unreadable file, since a pending rewrite would block every later job.
    parquet_files.verify_file(backup_path)
    yield {**file, "path": backup_path}


def _create_compaction_journal(spark: SparkSession, zone: str) -> WriteAheadJournal:
    def write_compacted(files: DataFrame) -> None:
        schema = to_arrow_schema(StructType.fromDDL(_STORED_SCHEMA))

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, key in zip(
                    batch["path"].to_pylist(), batch["source_key"].to_pylist()
                ):
                    yield from parquet_files.read_batches(path, schema, source_key=key)

        ship_package(spark)
        partitioned_files = files.repartitionByRange(
            estimate_file_set_task_count(files), "source_key", "part"
        )
        merged_df = partitioned_files.sortWithinPartitions("source_key").mapInArrow(
            read_files, _STORED_SCHEMA
        )
        with temporary_settings(spark, _UNSORTED_WRITE_CONF):
            save_table(
                merged_df, zone, partition_by=["source_key"], keep_other_partitions=True
            )

    return WriteAheadJournal(spark, f"{zone}/_compaction", write_compacted)


def _read_csv(spark: SparkSession, zone: str) -> DataFrame:
    """Read staged CSV files, using Spark's positional reader only if all headers are standard."""
    files = _list_data_files(spark, zone)
    if flat_map_files(files, _find_header_mismatch, "path string").isEmpty():
        schema = f"{STAGED_SCHEMA}, {EXTRA_FIELDS} string"
        return load_table(
            spark, zone, "csv", schema, mode="FAILFAST", recursiveFileLookup="true"
        )
    chunks = split_csv_files(files.withColumn("file_name", col("path"))).load()
    if rejected := raw_csv.get_rejected_files(raw_csv.validate_files(chunks)).first():
        raise ValueError(
            f"The staged file {rejected.file_name} is unreadable: {rejected.reason}."
        )
    string_exprs = {
        name: f"get(filter({EXTRA_FIELDS}, field -> field.name = '{name}'), 0).value"
        for name in _STORED_COLUMNS
    }
    string_exprs.update(zip(FIELDS, FIELDS))
    cast_exprs = {
        name: f"cast({string_exprs[name]} AS {dtype})"
        for name, dtype in STAGED_TYPES.items()
    }
    return raw_csv.read_records(chunks).select(
        *aliased_exprs(**string_exprs | cast_exprs)
    )


def _find_header_mismatch(file: Record) -> Iterator[Record]:
    with open_record(file) as source:
        if source.read(len(_CSV_HEADER)) != _CSV_HEADER:
            yield file
