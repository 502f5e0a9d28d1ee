"""Tests that CSV parsing is independent of chunk boundaries. The malformed data is synthetic."""

import random

import pytest

from tests import by_hand
from tests.awkward_data import BOM, SHORT_HEADER, generate_tables
from tests.support import assert_same_rows, make_input_df, collect_tuples
from trendlake.plans.cleaning import validate_and_report_files
from trendlake.sources import raw_csv
from trendlake.sources.csv_pieces import MAX_CHUNK_BYTES, split_csv_files
from trendlake.sources.files import list_files


def generate_malformed_files(count):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        BOM,
    ]
    for i in range(count):
        prefix = rng.choice(["", "", BOM, "\n", "\r\n", f"{BOM}\n\n"])
        header = rng.choice(["", '"two\nlines",']) + f"{SHORT_HEADER},tags,views"
        body = "".join(rng.choices(tokens, k=rng.randrange(60)))
        yield f"{i}.csv", (prefix + header + rng.choice(["\n", "\r\n"]) + body).encode()


def assert_matches_reference_parser(spark, tmp_path, files, piece_bytes):
    (tmp_path / "raw").mkdir()
    for name, content in files.items():
        (tmp_path / "raw" / name).write_bytes(content)
    chunks = split_csv_files(list_files(spark, tmp_path / "raw"), piece_bytes)
    validation_df, accepted_df = validate_and_report_files(
        chunks, str(tmp_path / "reports")
    )
    assert_same_rows(
        collect_tuples(validation_df), by_hand.expected_file_validation(files)
    )
    assert_same_rows(
        collect_tuples(raw_csv.read_records(accepted_df).drop("extra_fields")),
        [
            (name, *fields.values())
            for name, fields, _ in by_hand.expected_raw_records(files)
        ],
    )
    return chunks.load()


@pytest.mark.parametrize("piece_bytes", [2, 17, 200, MAX_CHUNK_BYTES])
def test_chunk_size_does_not_affect_parsed_records(spark, tmp_path, piece_bytes):
    edge_case_files = {
        row["file_name"]: row["content"] for row in generate_tables()["feed_files"]
    }
    files = {
        name: content for name, content in edge_case_files.items() if "/" not in name
    }
    assert_matches_reference_parser(
        spark, tmp_path, files | dict(generate_malformed_files(400)), piece_bytes
    )


def test_large_file_is_read_in_bounded_chunks(spark, tmp_path):
    record = 'v,"a\nv,looks,like a,record\n""b""",24.20.01,2024-01-19\n'
    files = {"large.csv": f"{SHORT_HEADER}\n{record * 5000}".encode()}
    chunks_df = assert_matches_reference_parser(
        spark, tmp_path, files, piece_bytes=10_000
    )
    assert chunks_df.selectExpr("max(length(content))").first()[0] < 10_200


def test_unclosed_quote_is_detected_without_loading_rest_of_file(spark, tmp_path):
    records = b"v,t,24.20.01,2024-01-19\n" * 5000
    header = SHORT_HEADER.encode()
    files = {
        "open.csv": header + b"\n" + records + b'v,"' + records,
        "open_and_latin1.csv": header + b'\nv,"' + records + b"caf\xe9\n",
        "open_header.csv": header + b',"' + records,
        "open_before_the_columns.csv": b'"' + header + b"\n" + records,
    }
    chunks_df = assert_matches_reference_parser(
        spark, tmp_path, files, piece_bytes=10_000
    )
    assert chunks_df.selectExpr("max(length(content))").first()[0] < 10_200


def test_large_files_stored_in_table_are_split_into_chunks(spark):
    rows = generate_tables()["feed_files"]
    chunks_df = split_csv_files(
        make_input_df(spark, "feed_files", rows), piece_bytes=500
    ).load()
    assert chunks_df.selectExpr("max(length(content))").first()[0] < 1000
    expected = by_hand.expected_file_validation(
        {row["file_name"]: row["content"] for row in rows}
    )
    assert_same_rows(collect_tuples(raw_csv.validate_files(chunks_df)), expected)


def test_parses_field_with_millions_of_characters(spark, tmp_path):
    title = '"",\n' * 1_000_000
    files = {"long.csv": f'{SHORT_HEADER}\nv,"{title}",24.20.01,2024-01-19\n'.encode()}
    assert_matches_reference_parser(spark, tmp_path, files, piece_bytes=1 << 20)
