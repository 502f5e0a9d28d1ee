"""Split CSV files into chunks so that multiple tasks can read a large file in parallel.

Quoted values may contain newlines, so a line start is not necessarily a record boundary. A line
can only start inside or outside quotes, however. Each byte range is therefore scanned in parallel
under both assumptions, and a window over the small per-range summaries resolves the actual quote
state. This is the two-pass scheme of Ge et al., "Speculative Distributed CSV Data Parsing for
Big Data Analytics" (SIGMOD 2019). No file content is shuffled.
"""

import codecs
import math
import operator
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    lag,
    last,
    lead,
    lit,
    octet_length,
    when,
)

from trendlake.operators.relational import union_all
from trendlake.scratch import materialize
from trendlake.sources.files import (
    Record,
    flat_map_files,
    open_record,
    estimate_task_count,
    materialize_files,
)
from trendlake.sources.raw_csv import CLOSED_RECORD, CLOSED_TEXT, filter_csv_files

MAX_CHUNK_BYTES = 8 << 20

_CLOSED_TEXT_RE = re.compile(CLOSED_TEXT.encode())
_TERMINATED_RECORD_RE = re.compile(rf"{CLOSED_RECORD}\n".encode())


class CsvChunks(NamedTuple):
    """Unread CSV chunks: inline content (``held``) and byte ranges of stored files (``spans``)."""

    held: tuple[DataFrame, ...] = ()
    spans: tuple[DataFrame, ...] = ()
    tasks: int = 0

    def union(self, other: Self) -> Self:
        return CsvChunks(*map(operator.add, self, other))

    def load(self, but_for: DataFrame | None = None) -> DataFrame:
        """Load chunks as ``file_name`` and ``content``. Files in ``but_for`` are never opened."""

        def drop_excluded(df: DataFrame) -> DataFrame:
            return df if but_for is None else df.join(but_for, "file_name", "left_anti")

        chunk_dfs = list(map(drop_excluded, self.held))
        if self.spans:
            spans_df = drop_excluded(union_all(self.spans)).repartition(self.tasks)
            chunk_dfs.append(
                flat_map_files(spans_df, _read_span, "file_name string, content binary")
            )
        return union_all(chunk_dfs)


def split_csv_files(
    files_df: DataFrame, piece_bytes: int = MAX_CHUNK_BYTES
) -> CsvChunks:
    """Split the ``.csv`` files of a file set into chunks at record boundaries.

    A chunk is at most ``piece_bytes`` plus a header and one record. A large file with an unclosed
    quote can't be split. It instead yields one short chunk that contains its header and
    reproduces its errors, so validation gives the same result.
    """
    files_df = filter_csv_files(files_df)
    if "path" in files_df.columns:
        return _split_stored_files(files_df, piece_bytes)
    files_df = files_df.select("file_name", "content")
    is_large = octet_length("content") > piece_bytes
    if not files_df.select(bool_or(is_large)).first()[0]:
        return CsvChunks(held=(files_df,))
    # A row is processed by a single task, so write large files to storage to read them in parallel.
    large_file_chunks = _split_stored_files(
        materialize_files(files_df.where(is_large)), piece_bytes
    )
    return large_file_chunks._replace(held=(files_df.where(~is_large),))


def _split_stored_files(files_df: DataFrame, piece_bytes: int) -> CsvChunks:
    file_count, total_bytes, max_file_bytes = files_df.selectExpr(
        "count(*)", "sum(size_bytes)", "coalesce(max(size_bytes), 0)"
    ).first()
    num_tasks = estimate_task_count(files_df.sparkSession, file_count, total_bytes)
    spans_df = files_df.where(f"size_bytes <= {piece_bytes}").selectExpr(
        "file_name", "path", "0L AS start", "size_bytes AS stop", "string(NULL) AS flaw"
    )
    if max_file_bytes > piece_bytes:
        large_df = files_df.where(f"size_bytes > {piece_bytes}")
        spans_df = spans_df.union(
            materialize(_compute_spans(large_df, piece_bytes, num_tasks), "csv-spans")
        )
    return CsvChunks(spans=(spans_df,), tasks=num_tasks)


def _compute_spans(files_df: DataFrame, piece_bytes: int, num_tasks: int) -> DataFrame:
    """Split each file at the first record boundary in each of its byte ranges."""
    ranges_df = files_df.selectExpr(
        "file_name",
        "path",
        "size_bytes",
        f"explode(sequence(0, size_bytes - 1, {piece_bytes})) AS start",
    ).withColumn("stop", col("start") + piece_bytes)
    summaries_df = flat_map_files(
        ranges_df.repartition(num_tasks),
        _scan_byte_range,
        "file_name string, path string, size_bytes bigint, start bigint, stop bigint, "
        "opens int, stays_open int, cut_if_closed bigint, cut_if_open bigint, is_utf8 boolean",
    )

    # A range preserves the quote state, flips it, or resets it to a fixed value. The state after a
    # range is the value of the last reset, flipped once for each flipping range since.
    window = Window.partitionBy("file_name").orderBy("start")
    flip_count = F.sum(expr("int(opens > stays_open)")).over(window)
    last_reset = last(expr("if(opens = stays_open, opens + flips, NULL)"), True).over(
        window
    )
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    error = when(bool_and("is_utf8").over(file_window), "open_quote").otherwise(
        "invalid_utf8"
    )
    return (
        summaries_df.withColumn("flips", flip_count)
        .withColumn("ends_open", (coalesce(last_reset, lit(0)) + col("flips")) % 2 == 1)
        .withColumn("starts_open", lag("ends_open", 1, False).over(window))
        .withColumn("cut", expr("if(starts_open, cut_if_open, cut_if_closed)"))
        .withColumn("flaw", when(last("ends_open").over(file_window), error))
        .where("cut IS NOT NULL")
        .withColumn("next_cut", lead("cut").over(window))
        .where("flaw IS NULL OR next_cut IS NULL")
        .withColumn(
            "stop", expr("if(flaw IS NULL, coalesce(next_cut, size_bytes), stop)")
        )
        .selectExpr("file_name", "path", "cut AS start", "stop", "flaw")
    )


def _scan_byte_range(span: Record) -> Iterator[Record]:
    """Scan the lines that start in a byte range under both possible initial quote states."""
    with open_record(span) as source:
        start = _find_line_start(source, span["start"])
        end = _find_line_start(source, span["stop"])
        source.seek(start)
        content = source.read(end - start)
    if start == 0:
        content = content.removeprefix(codecs.BOM_UTF8)
    quoted_content = b'"' + content
    record_match = _TERMINATED_RECORD_RE.match(quoted_content)
    yield {
        **span,
        "opens": int(not _CLOSED_TEXT_RE.fullmatch(content)),
        "stays_open": int(not _CLOSED_TEXT_RE.fullmatch(quoted_content)),
        "cut_if_closed": start if end > start else None,
        "cut_if_open": start + record_match.end() - 1 if record_match else None,
        "is_utf8": content.decode(errors="ignore").encode() == content,
    }


def _find_line_start(source: BinaryIO, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    source.seek(min(offset, source.seek(0, 2)) - 1)
    source.readline()
    return source.tell()


def _read_span(span: Record) -> Iterator[Record]:
    with open_record(span) as source:
        if span["flaw"]:
            # No record ends after the range of the last split point, so the header can't either.
            header, quotes_closed = _read_header(source, give_up_at=span["stop"])
            body = b"\xff" if span["flaw"] == "invalid_utf8" else b'"' * quotes_closed
        else:
            header, _ = _read_header(source)
            start = source.seek(max(span["start"], len(header)))
            body = source.read(max(span["stop"] - start, 0))
    yield {"file_name": span["file_name"], "content": header + body}


def _read_header(source: BinaryIO, give_up_at: float = math.inf) -> tuple[bytes, bool]:
    """Return the bytes up to the end of the first record, and whether its quotes are closed."""
    lines = [source.readline()]
    line = lines[0].removeprefix(codecs.BOM_UTF8)
    blank_lines = (b"\n", b"\r\n") if line.endswith(b"\r\n") else (b"\n",)
    while line in blank_lines:
        lines.append(line := source.readline())
    while not _CLOSED_TEXT_RE.fullmatch(line):
        if not lines[-1] or source.tell() >= give_up_at:
            return b"".join(lines), False
        lines.append(source.readline())
        line = b'"' + lines[-1]
    return b"".join(lines), True
