"""Tests that exports are lossless and compressed to a fraction of the raw text size."""

from pathlib import Path
from urllib.parse import urlparse

from tests.awkward_data import make_staged_row, write_tables
from tests.support import assert_matches_sql
from trendlake.queries.staging import export_staged_formats
from trendlake.queries.statements import statement


def test_combined_exports_are_smaller_than_raw_text(spark, tmp_path):
    rows = [
        make_staged_row(description=f"Part {i} of a series. " * 10) for i in range(2000)
    ]
    data_dir = write_tables(tmp_path, {"trending_staged": rows})
    summary = export_staged_formats(spark, data_dir)
    assert_matches_sql(summary, statement("export_summary"), data_dir)
    exported_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in summary.inputFiles()
    )
    assert 0 < exported_bytes < sum(len(row["description"]) for row in rows) / 2
