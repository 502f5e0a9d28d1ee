"""Tests for publishing to Parquet and configuring the serving database."""

import pyarrow.parquet as pq
import pytest

from tests.support import connect_duckdb, snapshot_files, make_staged_df
from trendlake.operators.analytics import PUBLISHED_TABLES, top_videos_by_views
from trendlake.plans.publishing import ProcessedZone, publish
from trendlake.queries.inputs import staged_rows
from trendlake.queries.statements import statement
from trendlake.sources.database import Database
from trendlake.sources.staging import read_staging, write_staging


def test_unreadable_staging_fails_before_any_write(spark, tmp_path):
    (tmp_path / "staging").mkdir()
    (tmp_path / "staging" / "part-0.parquet").write_text("made up, and not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        staged_df = read_staging(spark, str(tmp_path / "staging"))
        publish(staged_df, ProcessedZone(str(tmp_path / "out")))
    assert not snapshot_files(tmp_path / "out")


def write_dislikes_as_string(file):
    table = pq.read_table(file, partitioning=None)
    pq.write_table(table.drop(["dislikes"]).append_column("dislikes", [["many"]]), file)


def corrupt_dislikes_page(file):
    """Corrupt the ``dislikes`` data page, leaving the Parquet footer intact."""
    metadata = pq.read_metadata(file)
    content = bytearray(file.read_bytes())
    offset = (
        metadata.row_group(0)
        .column(metadata.schema.names.index("dislikes"))
        .data_page_offset
    )
    content[offset : offset + 16] = b"\xff" * 16
    file.write_bytes(content)


@pytest.mark.parametrize("spoil", [write_dislikes_as_string, corrupt_dislikes_page])
def test_unreadable_column_leaves_published_tables_unchanged(spark, tmp_path, spoil):
    staging_dir = tmp_path / "staging"
    zone = ProcessedZone(str(tmp_path / "processed"))
    write_staging(
        make_staged_df(spark, [{"views": 1, "dislikes": 1}]), str(staging_dir)
    )
    publish(read_staging(spark, str(staging_dir)), zone)
    before, (valid_file,) = snapshot_files(zone.path), staging_dir.glob("*/*.parquet")
    corrupt_file = valid_file.with_name("spoilt.parquet")
    corrupt_file.write_bytes(valid_file.read_bytes())
    spoil(corrupt_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish(read_staging(spark, str(staging_dir)), zone)
    assert snapshot_files(zone.path) == before


def test_database_is_configured_from_session_conf(spark):
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:postgresql://db.example/charts",
        "user": "etl",
        "password": "sesame",
    }
    assert Database.from_session(spark) is None
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.trendlake.jdbc.{name}", value)
    database = Database.from_session(session)
    assert {"url": database.url, **database.properties} == settings
    assert "sesame" not in repr(database)
