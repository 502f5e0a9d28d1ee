"""Read delivered ZIP archives on the executors.

Archives are represented as a file set (see :mod:`trendlake.sources.files`) keyed by
``archive_id`` and ordered by ``received_at``. A large archive is read in several splits
(``shares``), each covering the members that start within one byte range.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from trendlake.scratch import materialize
from trendlake.sources.files import (
    Record,
    flat_map_files,
    list_files,
    open_record,
    estimate_file_set_task_count,
    materialize_files,
)

SPLIT_BYTES = 128 << 20
_CHUNK_BYTES = 1 << 20

# Exceptions that zipfile raises for corrupt, encrypted or unsupported content.
_EXTRACT_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ``.zip`` files, using name as ``archive_id`` and mtime as ``received_at``."""
    zips_df = list_files(spark, folder).where(col("file_name").endswith(".zip"))
    return zips_df.withColumnsRenamed(
        {"file_name": "archive_id", "modified_at": "received_at"}
    )


class OpenedArchives(NamedTuple):
    """Stored archive splits (``shares``), their ``members`` and the number of read ``tasks``.

    ``members`` has one row per non-directory member, with an ``intact`` flag and its ``position``
    in the archive's central directory. An archive whose central directory is unreadable has a
    single row with position 0 and a null member name.
    """

    shares: DataFrame
    members: DataFrame
    tasks: int

    @classmethod
    def of(cls, archives: DataFrame, share_bytes: int = SPLIT_BYTES) -> Self:
        """List members and decompress them to verify checksums. Tasks return only metadata."""
        files_df = materialize_files(
            archives.withColumn("received_at", unix_micros("received_at"))
        )
        splits_df = files_df.selectExpr(
            "archive_id",
            "received_at",
            "path",
            f"{share_bytes} AS share_bytes",
            f"size_bytes div {share_bytes} AS last_share",
        ).withColumn("share", expr("explode(sequence(0, last_share))"))
        schema = (
            f"archive_id {dict(splits_df.dtypes)['archive_id']}, received_at bigint, share bigint, "
            "position int, member_name string, intact boolean"
        )
        num_tasks = estimate_file_set_task_count(files_df)
        members_df = flat_map_files(
            splits_df.repartition(num_tasks), _list_members, schema
        )
        return cls(splits_df, materialize(members_df, "members"), num_tasks)


class StorageReadError(Exception):
    """Reading an archive from storage failed. The archive may be valid, so the task is retried."""


class _ArchiveFileWrapper(io.RawIOBase):
    """Raises read errors as StorageReadError, since zipfile treats any OSError as corruption."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._size = source.seek(0, io.SEEK_END)
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if not 0 <= position <= self._size:
            raise OSError("The archive points outside of itself.")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        try:
            self._source.seek(self._position)
            content = self._source.read(min(size, self._size - self._position))
        except OSError as error:
            raise StorageReadError(error) from error
        self._position += len(content)
        return content


def _list_members(share: Record) -> Iterator[Record]:
    split_fields = {
        name: share[name] for name in ("archive_id", "received_at", "share")
    }
    with open_record(share) as source:
        try:
            archive = zipfile.ZipFile(_ArchiveFileWrapper(source))
        except _EXTRACT_ERRORS:
            if share["share"] == 0:
                yield {**split_fields, "position": 0, "intact": False}
            return
        for position, member in enumerate(archive.infolist(), start=1):
            split_id = min(
                max(member.header_offset, 0) // share["share_bytes"],
                share["last_share"],
            )
            if split_id == share["share"] and not member.filename.endswith("/"):
                metadata = {
                    "member_name": member.filename,
                    "intact": _is_intact(archive, member),
                }
                yield {**split_fields, "position": position, **metadata}


def _is_intact(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> bool:
    try:
        with archive.open(member) as stream:
            while stream.read(_CHUNK_BYTES):
                pass
    except _EXTRACT_ERRORS:
        return False
    return True
