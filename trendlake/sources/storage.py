"""File-level operations that Spark's readers and writers don't cover.

Raw files must keep their exact names and bytes, which no Spark writer supports. These helpers take
absolute URIs (see :func:`resolve_uri`), so they behave the same on the driver and on executors.
"""

import contextlib
import functools
import io
import json
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_RE = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20


def resolve_uri(spark: SparkSession, path: str | os.PathLike) -> str:
    """Resolve ``path`` as Spark's readers would, returning a normalized absolute URI."""
    path = os.fspath(path)
    if uri_match := _URI_RE.fullmatch(path):
        scheme, authority, path = uri_match.groups("")
    else:
        scheme, authority, _ = _URI_RE.fullmatch(_get_default_filesystem(spark)).groups(
            ""
        )
    if scheme == "file":
        return "file://" + os.path.realpath(path)
    if not uri_match and not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI, not {path!r}.")
    return f"{scheme}://{authority}{posixpath.normpath(path or '/')}".rstrip("/")


def get_filesystem_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's filesystem and path. As in Hadoop, the path is not percent-decoded."""
    scheme, authority, path = _URI_RE.fullmatch(uri).groups("")
    filesystem, root = _connect(_ARROW_SCHEMES.get(scheme, scheme), authority)
    return filesystem, root + path


def exists(uri: str) -> bool:
    filesystem, path = get_filesystem_and_path(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    filesystem, path = get_filesystem_and_path(uri)
    filesystem.create_dir(path)


def entries_of(folder: str) -> Iterator[fs.FileInfo]:
    """List a directory non-recursively, including empty and hidden files.

    Local directories are scanned lazily. Other filesystems return the full listing at once.
    """
    filesystem, path = get_filesystem_and_path(folder)
    if filesystem.type_name != "local":
        yield from filesystem.get_file_info(fs.FileSelector(path))
        return
    with os.scandir(path) as entries:
        yield from (filesystem.get_file_info(entry.path) for entry in entries)


def move_file(uri: str, target: str) -> None:
    """Move a file, doing nothing if an earlier attempt already moved it."""
    if exists(uri) or not exists(target):
        make_folder(posixpath.dirname(target))
        filesystem, path = get_filesystem_and_path(uri)
        filesystem.move(path, get_filesystem_and_path(target)[1])


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered reading and seeking."""
    filesystem, path = get_filesystem_and_path(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def write_file_atomically(uri: str, source: BinaryIO, drafts: str) -> None:
    """Write a temporary file in ``drafts``, then rename it so readers never see a partial write."""
    filesystem, target = get_filesystem_and_path(uri)
    temp_path = f"{get_filesystem_and_path(drafts)[1]}/.draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as sink:
            shutil.copyfileobj(source, sink, _BUFFER_BYTES)
        filesystem.move(temp_path, target)
    except BaseException:
        with contextlib.suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def read_json(uri: str) -> Any:
    with open_file(uri) as source:
        return json.load(source)


def read_json_if_exists(uri: str) -> Any:
    return read_json(uri) if exists(uri) else None


def write_json(uri: str, value: Any) -> None:
    """Write a small JSON file atomically."""
    folder = posixpath.dirname(uri)
    make_folder(folder)
    write_file_atomically(
        uri, io.BytesIO(json.dumps(value, indent=2).encode()), drafts=folder
    )


@functools.lru_cache(maxsize=8)
def _get_default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


@functools.cache
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, root.rstrip("/")
