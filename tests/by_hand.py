"""Naive Python reference implementations of file ingestion, used to verify the Spark jobs."""

import hashlib
import io
import re
import zipfile

from tests.awkward_data import SCHEMAS, make_raw_row
from tests.support import connect_duckdb
from trendlake.functions.fields import NULL_TOKENS
from trendlake.queries.statements import statement
from trendlake.schema import FIELDS

REQUIRED_COLUMNS = {"video_id", "title", "trending_date", "publish_time"}


def parse_csv(content):
    """Parse CSV bytes with a state machine and return ``(status, header, data rows)``."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "invalid_utf8", [], []
    if re.match(r"[^\n]*\r\n", text):
        text = text.replace("\r\n", "\n")
    records = []
    fields = []
    chars = []
    state = "start"
    for char in text + "\n":
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            chars.append(char)
        elif char == '"' and state in ("start", "closed"):
            chars += '"' if state == "closed" else ""
            state = "quoted"
        elif char == "\n" and state == "start" and not fields:
            continue
        elif char in ",\n":
            fields.append("".join(chars))
            chars, state = [], "start"
            if char == "\n":
                records.append(fields)
                fields = []
        else:
            chars.append(char)
            state = "plain"
    if state == "quoted":
        records.append([*fields, "".join(chars[:-1])])
    header, *data = records or [[]]
    if not REQUIRED_COLUMNS <= set(header):
        return "missing_column", [], []
    if state == "quoted":
        return "open_quote", [], []
    if any(len(record) > len(header) for record in data):
        return "long_record", [], []
    padding = [""] * len(header)
    return "accepted", header, [(record + padding)[: len(header)] for record in data]


def parse_csv_files(files):
    """Apply :func:`parse_csv` to each CSV file in a mapping of file names to bytes."""
    return {
        name: parse_csv(content)
        for name, content in files.items()
        if name.endswith(".csv")
    }


def expected_file_validation(files):
    for name, (status, header, data) in parse_csv_files(files).items():
        schema_drift = [set(FIELDS) - set(header), set(header) - set(FIELDS)]
        details = [len(data), *[",".join(sorted(columns)) for columns in schema_drift]]
        yield (name, status, *(details if status == "accepted" else [None] * 3))


def expected_raw_records(files):
    """Yield the file name, a dict of the twelve schema fields and any extra values per record."""
    for name, (_, header, data) in parse_csv_files(files).items():
        field_indices = {
            field: header.index(field) for field in FIELDS if field in header
        }
        for values in data:
            known_fields = {
                field: values[index] or None for field, index in field_indices.items()
            }
            extra_values = [
                value
                for index, value in enumerate(values)
                if index not in field_indices.values()
            ]
            yield name, {**dict.fromkeys(FIELDS), **known_fields}, extra_values


def expected_staged_rows(files):
    """Return the cleaned rows.

    Extra column values are temporarily appended to ``source_file`` so that records differing
    only in those columns are not deduplicated.
    """
    raw = [
        make_raw_row(
            source_file=f"{name}\n{[v not in NULL_TOKENS and v for v in extra_values]}",
            **fields,
        )
        for name, fields, extra_values in expected_raw_records(files)
    ]
    cleaned = (
        connect_duckdb(trending_raw=raw).sql(statement("cleaned_records")).fetchall()
    )
    rows = [dict(zip(SCHEMAS["trending_staged"].names, values)) for values in cleaned]
    return [
        {**row, "source_file": row["source_file"].rpartition("\n")[0]} for row in rows
    ]


def expected_column_types(files):
    type_checks = {
        "empty": lambda text: False,
        "bigint": lambda text: (
            re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        ),
        "double": lambda text: re.fullmatch(
            r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", text
        ),
        "boolean": lambda text: text.lower() in ("true", "false"),
        "string": lambda text: True,
    }
    for name, (_, header, data) in parse_csv_files(files).items():
        for index, column in enumerate(header):
            values = [
                record[index] for record in data if record[index] not in NULL_TOKENS
            ]
            inferred_type = next(
                dtype for dtype, check in type_checks.items() if all(map(check, values))
            )
            yield name, index + 1, column, inferred_type, len(values)


def expected_landing_result(name, content):
    """Return a file's status, target folder, size and checksum, assuming it is not superseded."""
    folder = (
        "video"
        if name.endswith(".csv")
        else "category" if name.endswith(".json") else None
    )
    if "/" in name or "\\" in name:
        return "refused", None, None, None
    if folder is None or content is None:
        return "failed" if folder else "ignored", None, None, None
    return "landed", folder, len(content), hashlib.sha256(content).hexdigest()


def expected_archive_extraction(archives):
    """Return the extraction manifest and the files landed in the raw zone."""
    manifest, landed_files = [], {}
    latest_first = sorted(
        archives, key=lambda a: (a["received_at"], a["archive_id"]), reverse=True
    )
    for archive in latest_first:
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        except zipfile.BadZipFile:
            manifest.append(
                (archive["archive_id"], 0, None, "failed", None, None, None)
            )
            continue
        for position, member in reversed(list(enumerate(zip_file.infolist(), start=1))):
            try:
                content = zip_file.read(member)
            except zipfile.BadZipFile:
                content = None
            result = expected_landing_result(member.filename, content)
            if result[0] == "landed" and member.filename in landed_files:
                result = ("replaced", None, None, None)
            elif result[0] == "landed":
                landed_files[member.filename] = content
            if not member.is_dir():
                manifest.append(
                    (archive["archive_id"], position, member.filename, *result)
                )
    return manifest, landed_files
