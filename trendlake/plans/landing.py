"""Ingest delivered files into the raw zone: CSV files into ``video``, JSON into ``category``.

Files are extracted and copied in Spark tasks. Each file is committed by a rename once it is fully
written, so lost, retried or duplicate tasks don't change the output.
"""

import errno
import hashlib
import logging
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.sources import storage
from trendlake.sources.archives import SPLIT_BYTES, OpenedArchives
from trendlake.sources.files import (
    Record,
    flat_map_files,
    open_record,
    check_no_input_overwrite,
    estimate_file_set_task_count,
)
from trendlake.sources.tables import load_table, save_table

log = logging.getLogger(__name__)

FOLDERS = {".csv": "video", ".json": "category"}
_RECEIPT_SCHEMA = "file_name string, folder string, size_bytes bigint, sha256 string"
_MAX_NAME_BYTES = 255
# Storage errors that indicate an invalid file name. Any other error may be transient.
_NAME_ERRORS = (errno.ENAMETOOLONG, errno.EILSEQ, errno.EISDIR)


def land_files(
    files: DataFrame, raw_zone: str, replace_zone: bool = False
) -> DataFrame:
    """Copy a file set into the raw zone and return a manifest with one row per file.

    ``status`` is ``refused`` for a name containing a path separator, ``ignored`` for an unsupported
    extension, ``failed`` for an invalid file name, and otherwise ``landed``. Size and checksum
    come from reading the copy back. Other storage errors fail the task, which Spark retries.

    Files with the same name are overwritten. ``replace_zone`` overwrites the entire zone.
    """
    raw_zone = _resolve_target(files, raw_zone, replace_zone)
    source_column = "path" if "path" in files.columns else "content"
    routed = files.select(
        "file_name", source_column, _folder("file_name").alias("folder")
    )
    receipts = flat_map_files(
        _repartition_files(routed, estimate_file_set_task_count(files)),
        partial(_copy_file, raw_zone),
        _RECEIPT_SCHEMA,
    )
    receipts = _write_zone(receipts, raw_zone, replace_zone)
    status = (
        _rejection_status("file_name")
        .when(isnull("sha256"), "failed")
        .otherwise("landed")
    )
    return receipts.select(
        "file_name", status.alias("status"), "folder", "size_bytes", "sha256"
    )


def land_archives(
    archives: DataFrame,
    raw_zone: str,
    replace_zone: bool = False,
    share_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Extract ZIP archives into the raw zone and return a manifest with one row per member.

    Uses the statuses of :func:`land_files`. A corrupt member or archive is marked ``failed``, and
    an intact member is ``replaced`` if a later one with the same name lands. The latest is chosen
    from the member listing alone, so file contents are never shuffled and each file has one writer.
    """
    raw_zone = _resolve_target(archives, raw_zone, replace_zone)
    return land_members(
        OpenedArchives.of(archives, share_bytes), raw_zone, replace_zone
    )


def latest_members(members: DataFrame) -> DataFrame:
    """Return the ``folder``, number of ``versions`` and latest ``member`` for each eligible name."""
    latest_member_sql = "max(struct(received_at, archive_id, position, share))"
    return (
        members.withColumn("folder", _folder("member_name"))
        .where("intact AND folder IS NOT NULL")
        .groupBy("member_name", "folder")
        .agg(*aliased_exprs(versions="count(*)", member=latest_member_sql))
    )


def land_members(
    archives: OpenedArchives, raw_zone: str, replace_zone: bool = False
) -> DataFrame:
    """Extract the listed members of already opened archives. See :func:`land_archives`."""
    splits, members, tasks = archives
    # Splits are bounded in size, so the member list collected for each one is bounded too.
    members_by_split = (
        latest_members(members)
        .groupBy("member.archive_id", "member.share")
        .agg(*aliased_exprs(wanted="collect_list(struct(member.position, folder))"))
    )
    receipts = flat_map_files(
        splits.join(members_by_split, ["archive_id", "share"]).repartition(tasks),
        partial(_extract_members, raw_zone),
        f"archive_id {dict(members.dtypes)['archive_id']}, position int, {_RECEIPT_SCHEMA}",
    )
    receipts = _write_zone(receipts, raw_zone, replace_zone).selectExpr(
        "file_name AS member_name",
        "struct(archive_id, position, folder, size_bytes, sha256) copy",
    )

    status = (
        _rejection_status("member_name")
        .when(expr("NOT intact OR copy.sha256 IS NULL"), "failed")
        .when(
            expr("copy.archive_id = archive_id AND copy.position = position"), "landed"
        )
        .otherwise("replaced")
    )
    manifest = members.join(receipts, "member_name", "left").withColumn(
        "status", status
    )
    return manifest.selectExpr(
        "archive_id",
        "position",
        "member_name",
        "status",
        *[
            f"if(status = 'landed', copy.{field}, NULL) AS {field}"
            for field in ("folder", "size_bytes", "sha256")
        ],
    )


def landed_files(spark: SparkSession, raw_zone: str, folder: str) -> DataFrame:
    """Return the file set last landed in ``folder``, using receipts to avoid a directory listing."""
    raw_zone = storage.resolve_uri(spark, raw_zone)
    receipts = load_table(spark, f"{raw_zone}/report=receipts", schema=_RECEIPT_SCHEMA)
    path = concat(lit(f"{raw_zone}/{folder}/"), "file_name").alias("path")
    return receipts.where(col("folder") == folder).select(
        "file_name", path, "size_bytes"
    )


def summarize_manifest(manifest: DataFrame) -> DataFrame:
    """Count the files found and landed per folder, from a file or archive manifest.

    Refused and ignored files count under ``none``, and unreadable archives under ``unreadable``.
    """
    name_column = "member_name" if "member_name" in manifest.columns else "file_name"
    folder = coalesce(
        _folder(name_column), when(isnull(name_column), "unreadable"), lit("none")
    )
    return manifest.groupBy(folder.alias("folder")).agg(
        *aliased_exprs(
            files_found="count(*)",
            files_landed="count_if(status = 'landed')",
            files_replaced="count_if(status = 'replaced')",
            files_failed="count_if(status = 'failed')",
            bytes_landed="coalesce(sum(size_bytes), 0)",
        )
    )


def find_duplicate_files(manifest: DataFrame) -> DataFrame:
    """Find duplicates by checksum in a :func:`land_files` manifest. ``copy_of`` names the original.

    Cleaning deduplicates only within a file, so every copy adds its rows to the totals again.
    Among identical files, the one with the shortest name is treated as the original.
    """
    landed = manifest.where("size_bytes > 0")
    originals = landed.groupBy("sha256").agg(
        *aliased_exprs(
            copy_of="min_by(file_name, struct(length(file_name), file_name))"
        )
    )
    duplicates = null_safe_join(landed, originals, ["sha256"]).where(
        "file_name <> copy_of"
    )
    return duplicates.select("file_name", "copy_of", "size_bytes", "sha256")


def _resolve_target(deliveries: DataFrame, raw_zone: str, replace_zone: bool) -> str:
    raw_zone = storage.resolve_uri(deliveries.sparkSession, raw_zone)
    if replace_zone:
        check_no_input_overwrite(deliveries, raw_zone)
    return raw_zone


def _has_path(name_column: str) -> Column:
    return col(name_column).rlike(r"[/\\]")


def _folder(name_column: str) -> Column:
    folder = when(_has_path(name_column), None)
    for suffix, target in FOLDERS.items():
        folder = folder.when(col(name_column).endswith(suffix), target)
    return folder


def _rejection_status(name_column: str) -> Column:
    is_unsupported = isnotnull(name_column) & isnull(_folder(name_column))
    return when(_has_path(name_column), "refused").when(is_unsupported, "ignored")


def _repartition_files(files: DataFrame, tasks: int | None) -> DataFrame:
    return files.repartition(tasks) if tasks else files


def _write_zone(receipts: DataFrame, raw_zone: str, replace_zone: bool) -> DataFrame:
    """Trigger the file copies with a single Spark write to the zone and return their receipts.

    Spark clears either the whole zone or just the previous receipts before the write's final
    stage starts. The copying must run in that stage, so no shuffle may follow it.
    """
    spark = receipts.sparkSession
    # Dynamic partition overwrite only replaces partitions that receive rows, so always write one.
    placeholder = spark.sql("SELECT string(NULL) AS file_name")
    output = receipts.unionByName(placeholder, True).withColumn(
        "report", lit("receipts")
    )
    save_table(
        output,
        raw_zone,
        partition_by=["report"],
        keep_other_partitions=not replace_zone,
    )
    for folder in FOLDERS.values():
        storage.make_folder(f"{raw_zone}/{folder}")
    stored = load_table(spark, f"{raw_zone}/report=receipts", schema=receipts.schema)
    return stored.where("file_name IS NOT NULL")


def _copy_file(raw_zone: str, file: Record) -> Iterator[Record]:
    if file["folder"] is None:
        yield {"file_name": file["file_name"]}
    else:
        yield _write_file(
            raw_zone, file["folder"], file["file_name"], partial(open_record, file)
        )


def _extract_members(raw_zone: str, share: Record) -> Iterator[Record]:
    with open_record(share) as source, zipfile.ZipFile(source) as archive:
        for entry in share["wanted"]:
            member = archive.infolist()[entry["position"] - 1]
            opener = partial(archive.open, member)
            receipt = _write_file(raw_zone, entry["folder"], member.filename, opener)
            yield {
                "archive_id": share["archive_id"],
                "position": entry["position"],
                **receipt,
            }


def _write_file(
    raw_zone: str, folder: str, name: str, open_source: Callable[[], BinaryIO]
) -> Record:
    """Write one file and return its receipt, which has only ``file_name`` if the name is invalid."""
    target_path = f"{raw_zone}/{folder}/{name}"
    temp_dir = f"{raw_zone}/_drafts"
    storage.make_folder(f"{raw_zone}/{folder}")
    storage.make_folder(temp_dir)
    try:
        if "\0" in name or len(name.encode()) > _MAX_NAME_BYTES:
            raise OSError(errno.EILSEQ, "No file can have this name")
        with open_source() as source:
            storage.write_file_atomically(target_path, source, temp_dir)
    except OSError as error:
        if error.errno not in _NAME_ERRORS:
            raise
        log.warning("Couldn't land %r: %s", name, error)
        return {"file_name": name}
    with storage.open_file(target_path) as written_file:
        digest = hashlib.file_digest(written_file, "sha256").hexdigest()
        size = written_file.tell()
    return {"file_name": name, "folder": folder, "size_bytes": size, "sha256": digest}
