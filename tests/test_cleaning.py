"""Tests for cleaning rules and for writes to the staging and quarantine zones."""

import pytest

from tests.awkward_data import BASE_TIMESTAMP, SHORT_HEADER, make_raw_row
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_tuples,
    snapshot_files,
    make_staged_df,
)
from trendlake.operators.cleaning import CleaningRules, clean_records
from trendlake.plans.cleaning import clean_files, restage
from trendlake.plans.quarantine import quarantine
from trendlake.sources.csv_pieces import split_csv_files
from trendlake.sources.staging import read_staging, replace_sources, write_staging
from trendlake.sources.tables import load_table, save_table


def make_raw_df(spark, *rows):
    return make_input_df(spark, "trending_raw", [make_raw_row(**row) for row in rows])


def test_deduplicates_after_casting_and_before_trimming(spark):
    raw = make_raw_df(
        spark,
        {"views": "12", "tags": "NA"},
        {"views": "12.0", "tags": None},
        {"views": "12", "title": " t"},
        {"views": "12", "trending_date": "24.20.1"},
        {"views": "12", "source_file": "GBvideos.csv"},
    )
    cleaned = clean_records(raw).select("country", "title", "views")
    assert_same_rows(collect_tuples(cleaned), [("US", "t", 12)] * 3 + [("GB", "t", 12)])


def test_allows_missing_optional_columns_and_rejects_missing_required_columns(spark):
    raw = make_raw_df(spark, {})
    cleaned = clean_records(raw.drop("description", "likes", "tags"))
    assert collect_tuples(cleaned.select("description", "likes", "tags")) == [
        ("", None, None)
    ]
    with pytest.raises(ValueError, match="publish_time"):
        clean_records(raw.drop("publish_time"))


def test_cleaning_rules_are_configurable(spark):
    raw = make_raw_df(
        spark, {"title": "NA", "publish_time": "19/01/2024"}, {"title": "?"}
    )
    rules = CleaningRules(null_tokens=("?",), time_formats=("dd/MM/yyyy",))
    assert collect_tuples(clean_records(raw, rules).select("title")) == [("NA",)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_staging_preserves_extra_columns(spark, tmp_path, file_format):
    raw = make_raw_df(spark, {}).selectExpr(
        "*", "explode(array('x', 'NA', 'null')) AS `a.b`"
    )
    write_staging(clean_records(raw), str(tmp_path), file_format)
    staged = read_staging(spark, str(tmp_path), file_format, extra_fields=True)
    extra_fields = collect_tuples(staged.selectExpr("inline(extra_fields)"))
    assert_same_rows(extra_fields, [("a.b", "x"), ("a.b", None)])


def test_clean_files_reports_rejected_files_and_row_counts(spark, tmp_path):
    record = "v,t,24.20.01,2024-01-19"
    file_contents = {
        "good.csv": f"{SHORT_HEADER},note\n{record},a\n{record},a\n{record},b\nv,t,never\n",
        "blank.csv": SHORT_HEADER,
        "wide.csv": f"{SHORT_HEADER}\n{record},surplus\n",
    }
    files = [
        {"file_name": name, "landed_at": BASE_TIMESTAMP, "content": text.encode()}
        for name, text in file_contents.items()
    ]
    staging_dir = str(tmp_path / "staging")
    reports_dir = str(tmp_path / "reports")
    clean_files(
        split_csv_files(make_input_df(spark, "feed_files", files)),
        staging_dir,
        reports_dir,
    )

    assert collect_tuples(load_table(spark, f"{reports_dir}/rejected_files")) == [
        ("wide.csv", "long_record")
    ]
    counts = load_table(spark, f"{reports_dir}/file_row_counts")
    assert_same_rows(collect_tuples(counts), [("good.csv", 4, 2), ("blank.csv", 0, 0)])
    notes = read_staging(spark, staging_dir, extra_fields=True).selectExpr(
        "inline(extra_fields)"
    )
    assert_same_rows(collect_tuples(notes), [("note", "a"), ("note", "b")])


def test_restage_overwrites_or_clears_only_sources_in_batch(spark, tmp_path):
    staging_dir = str(tmp_path)
    existing_rows = [
        {"source_file": name, "title": "old"} for name in ("kept", "resent", "emptied")
    ]
    write_staging(make_staged_df(spark, existing_rows), staging_dir)
    (untouched_partition,) = tmp_path.glob("source_key=kept-*")
    files_before = snapshot_files(untouched_partition)
    invalid_row = {"source_file": "emptied", "title": None}
    batch = make_raw_df(spark, {"source_file": "resent"}, invalid_row)
    for _ in range(2):
        restage(batch, staging_dir)
        staged = read_staging(spark, staging_dir).select("source_file", "title")
        assert_same_rows(collect_tuples(staged), [("kept", "old"), ("resent", "t")])
    assert files_before and snapshot_files(untouched_partition) == files_before


def test_csv_staging_replaces_one_source_and_can_infer_types(spark, tmp_path):
    staging_dir = str(tmp_path)
    rows = [
        {"source_file": name, "views": 5_000_000_000} for name in ("a.csv", "b.csv")
    ]
    write_staging(make_staged_df(spark, rows), staging_dir, "csv")
    replace_sources(
        make_staged_df(spark, [{**rows[0], "views": 1}]), staging_dir, file_format="csv"
    )

    inferred = read_staging(spark, staging_dir, "csv", infer_types=True)
    dtypes = dict(inferred.dtypes)
    assert (dtypes["trending_date"], dtypes["publish_time"]) == ("date", "timestamp")
    views = collect_tuples(inferred.select("source_file", "views"))
    assert_same_rows(views, [("a.csv", 1), ("b.csv", 5_000_000_000)])


def test_quarantine_is_overwritten_on_rerun(spark, tmp_path):
    raw = make_raw_df(spark, {}, {"title": "N/A"})
    for _ in range(2):
        quarantined = quarantine(raw, str(tmp_path))
    assert collect_tuples(quarantined.select("title", "reason")) == [
        ("N/A", "missing_title")
    ]


def test_failed_saves_and_loads_raise(spark, tmp_path):
    with pytest.raises(Exception, match="no_such_format"):
        save_table(spark.range(1), str(tmp_path / "table"), "no_such_format")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_table(spark, str(tmp_path / "absent"))
