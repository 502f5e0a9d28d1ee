"""Tests for staging appends, compaction and quarantine repair, including failure recovery."""

import pytest

from tests.awkward_data import make_raw_row
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_tuples,
    snapshot_files,
    make_staged_df,
)
from trendlake.functions.times import ISO_DATE_FORMAT
from trendlake.operators.cleaning import CleaningRules, clean_records
from trendlake.plans import quarantine
from trendlake.sources import staging, storage
from trendlake.sources.staging import (
    append_staging,
    compact_staging,
    count_files_per_source,
    read_staging,
    replace_sources,
    write_staging,
)
from trendlake.sources.tables import load_table, save_table


def make_source_df(spark, **views_by_source):
    rows = [
        {"source_file": name, "views": n}
        for name, views in views_by_source.items()
        for n in views
    ]
    return make_staged_df(spark, rows)


def test_overwrite_is_used_only_for_existing_source_partitions(
    spark, tmp_path, monkeypatch
):
    zone, overwritten = str(tmp_path), []

    def spy_save_table(df, *args, **kwargs):
        overwritten.append(collect_tuples(df.select("source_file").distinct()))
        save_table(df, *args, **kwargs)

    monkeypatch.setattr(staging, "save_table", spy_save_table)
    replace_sources(make_source_df(spark, kept=[1, 1], resent=[2, 3]), zone)
    replace_sources(make_source_df(spark, resent=[4], new=[5, None]), zone)
    assert overwritten == [[("resent",)]]
    expected_df = make_source_df(spark, kept=[1, 1], resent=[4], new=[5, None])
    assert_same_rows(
        collect_tuples(read_staging(spark, zone)), collect_tuples(expected_df)
    )


def test_compaction_recovers_from_failure_and_skips_single_file_sources(
    spark, tmp_path, monkeypatch
):
    zone = str(tmp_path)
    write_staging(make_source_df(spark, whole=[1], scattered=[2, 2]), zone)
    for append_id in ("first", "second", "second"):
        append_staging(make_source_df(spark, scattered=[2, None]), zone, append_id)
    assert dict(collect_tuples(count_files_per_source(spark, zone))) == {
        "whole": 1,
        "scattered": 3,
    }
    (single_file_dir,), rows = tmp_path.glob("source_key=whole-*"), collect_tuples(
        read_staging(spark, zone)
    )
    before = snapshot_files(single_file_dir)

    def fail_after_partial_write(merged_df, *args, **kwargs):
        save_table(merged_df.limit(1), *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staging, "save_table", fail_after_partial_write)
        compact_staging(spark, zone)
    compact_staging(spark, zone)

    assert len(rows) == 7 and snapshot_files(single_file_dir) == before
    assert_same_rows(collect_tuples(read_staging(spark, zone)), rows)
    assert len(list(tmp_path.glob("source_key=*/*.parquet"))) == 2
    compacted = snapshot_files(zone)
    compact_staging(spark, zone)
    assert snapshot_files(zone) == compacted


def test_compaction_journals_one_row_per_file_and_deletes_temp_copies(
    spark, tmp_path, monkeypatch
):
    zone = str(tmp_path)
    journal_row_counts = []
    original_finish = staging.WriteAheadJournal.finish
    for append_id in "ab":
        append_staging(make_source_df(spark, scattered=range(50)), zone, append_id)

    def spy_finish(journal):
        if storage.read_json_if_exists(f"{journal.folder}/is_pending"):
            journal_row_counts.append(
                load_table(spark, f"{journal.folder}/rows").count()
            )
        original_finish(journal)

    monkeypatch.setattr(staging.WriteAheadJournal, "finish", spy_finish)
    compact_staging(spark, zone)
    assert journal_row_counts == [2] and not list(tmp_path.rglob("_attachments/*"))
    expected_df = make_source_df(spark, scattered=[*range(50), *range(50)])
    assert_same_rows(
        collect_tuples(read_staging(spark, zone)), collect_tuples(expected_df)
    )


def test_compaction_skips_large_files(spark, tmp_path):
    for append_id in "ab":
        append_staging(make_source_df(spark, large=range(50)), str(tmp_path), append_id)
    before = snapshot_files(tmp_path)
    compact_staging(spark, str(tmp_path), target_bytes=2000)
    assert snapshot_files(tmp_path) == before


@pytest.mark.parametrize("record", ["/_appends/", "/is_pending"])
def test_interrupted_repair_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, record
):
    zone = str(tmp_path / "staging")
    quarantine_path = str(tmp_path / "quarantine")
    dates = ["24.20.01", "2024-01-21", "2024-01-21", "2024-01-32", "2024-01-32"]
    raw_df = make_input_df(
        spark, "trending_raw", [make_raw_row(trending_date=date) for date in dates]
    )
    write_staging(clean_records(raw_df), zone)
    quarantine.quarantine(raw_df, quarantine_path)
    rules = CleaningRules(date_formats=(ISO_DATE_FORMAT,))
    original_write_json = storage.write_json

    def fail_before_metadata_write(uri, value):
        if record in uri:
            raise InterruptedError
        original_write_json(uri, value)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_json", fail_before_metadata_write)
        quarantine.repair(spark, quarantine_path, zone, rules)
    assert [
        quarantine.repair(spark, quarantine_path, zone, rules).count() for _ in range(2)
    ] == [1, 0]
    days_df = read_staging(spark, zone).selectExpr("day(trending_date)")
    assert sorted(collect_tuples(days_df)) == [(20,), (21,)]
    quarantined_df = load_table(spark, quarantine_path).select(
        "trending_date", "reason"
    )
    assert collect_tuples(quarantined_df) == [("2024-01-32", "bad_trending_date")] * 2


def test_staged_csv_columns_are_matched_by_name(spark, tmp_path):
    write_staging(make_source_df(spark, usual=[1]), str(tmp_path), "csv")
    header = "note,views,source_file,publish_time,title,trending_date,video_id\n"
    record = 'x,{},reordered,2024-01-19T00:00:00Z,"N/A\r\n",2024-01-20,v\n'
    (tmp_path / "by-hand.csv").write_text(header + record.format(5_000_000_000))
    staged_df = read_staging(spark, str(tmp_path), "csv")[
        "source_file", "title", "views", "likes"
    ]
    expected = [("usual", "t", 1, None), ("reordered", "N/A\r\n", 5_000_000_000, None)]
    assert_same_rows(collect_tuples(staged_df), expected)

    (tmp_path / "by-hand.csv").write_text(header + record.format("many"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_staging(spark, str(tmp_path), "csv").collect()
