"""Tests that incremental merges are safe to rerun and recover from interruption."""

import pytest

from tests.awkward_data import date_at_offset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    snapshot_files,
    make_staged_df,
)
from trendlake.operators.cleaning import clean_without_dedup
from trendlake.plans.incremental import LatestVideos, MonthlyHistory
from trendlake.plans.star_schema import StarSchema
from trendlake.queries import merges
from trendlake.queries.inputs import category_files, raw_records, staged_rows
from trendlake.queries.statements import statement
from trendlake.sources import storage
from trendlake.sources.categories import read_categories
from trendlake.sources.versioned import VersionedTable


def fail_before_commit(monkeypatch, table_name):
    """Simulate a job failure after the data is written but before the version is committed."""
    original_write_json = storage.write_json

    def failing_write_json(uri, value):
        if f"/{table_name}/versions/" in uri:
            raise InterruptedError
        original_write_json(uri, value)

    monkeypatch.setattr(storage, "write_json", failing_write_json)


def test_versioned_table_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id int, step int", ["id"], fold_after=2)
    assert table.read().isEmpty()
    expected = {}
    for step in range(8):
        upserted_id = [None, 1, 2, 3][step % 4]
        deleted_id = [2, 3, None, 0][step % 4]
        table.upsert(
            spark.sql(
                "FROM VALUES (int(?), ?, false), (int(?), 0, true) AS changes(id, step, _deleted)",
                [upserted_id, step, deleted_id],
            )
        )
        assert dict(collect_tuples(table.read(before=step))) == expected
        expected[upserted_id] = step
        expected.pop(deleted_id, None)
        assert_same_rows(collect_tuples(table.read()), expected.items())
    assert len(list(tmp_path.glob("rows-*"))) <= 4


def test_versioned_table_preserves_directories_from_other_runs(spark, tmp_path):
    VersionedTable(spark, tmp_path, "id bigint").replace(spark.range(1))
    (previous_run_dir,) = tmp_path.glob("rows-*")
    table = VersionedTable(spark, tmp_path, "id bigint")
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows))
    assert table.read().count() == 4
    assert previous_run_dir.exists() and len(list(tmp_path.glob("rows-*"))) == 3
    with pytest.raises(ValueError, match="new checkpoint"):
        table.replace(spark.range(1), version=0)


def test_latest_videos_merge_handles_interruption_and_rerun(
    spark, tmp_path, monkeypatch
):
    def make_videos_df(views, **day_offsets):
        rows = [
            {
                "video_id": video_id,
                "trending_date": date_at_offset(offset),
                "views": views,
            }
            for video_id, offset in day_offsets.items()
        ]
        return make_staged_df(spark, rows)

    def read_committed_rows():
        df = LatestVideos(spark, tmp_path / "latest").read()
        return sorted(collect_tuples(df.select("video_id", "views", "action")))

    table = LatestVideos(spark, tmp_path / "latest")
    batch = make_videos_df(1, a=5, b=4, c=0)
    table.start(make_videos_df(9, a=5, b=5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "latest")
        table.merge(batch)
    assert read_committed_rows() == [("a", 9, "kept"), ("b", 9, "kept")]
    table.merge(batch)
    assert read_committed_rows() == [
        ("a", 1, "updated"),
        ("b", 9, "kept"),
        ("c", 1, "inserted"),
    ]
    table.merge(batch)
    assert read_committed_rows() == [
        ("a", 1, "updated"),
        ("b", 9, "kept"),
        ("c", 1, "updated"),
    ]


def test_history_merge_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    history = MonthlyHistory(spark, str(tmp_path))
    existing_rows = [
        {"trending_date": date_at_offset(0), "country": None},
        {"trending_date": date_at_offset(-60)},
    ]
    history.start(make_staged_df(spark, existing_rows))
    files_before = snapshot_files(tmp_path / "year=2023"), snapshot_files(
        tmp_path / "year=2024"
    )
    new_rows = [
        {"trending_date": date_at_offset(1), "views": views} for views in (None, 3, 2)
    ]

    assert collect_tuples(
        history.merge(make_staged_df(spark, existing_rows + new_rows)).select("views")
    ) == [(3,)]
    assert history.merge(make_staged_df(spark, existing_rows + new_rows)).isEmpty()
    assert history.read().count() == 3
    assert snapshot_files(tmp_path / "year=2023") == files_before[0]
    assert files_before[1].items() < snapshot_files(tmp_path / "year=2024").items()


DIMENSION_NATURAL_KEYS = {
    "video_key": ["video_id"],
    "channel_key": ["channel_title"],
    "category_key": ["country", "category_id"],
}


def test_star_schema_facts_and_surrogate_keys(spark, data_dir):
    facts = spark.createDataFrame(merges.load_star_schema(spark, data_dir).toArrow())
    assert_matches_sql(
        facts.drop(*DIMENSION_NATURAL_KEYS), statement("star_facts"), data_dir
    )
    for surrogate_key, natural_key in DIMENSION_NATURAL_KEYS.items():
        pairs = set(collect_tuples(facts.select(surrogate_key, *natural_key)))
        surrogate_values = {pair[0] for pair in pairs} - {None}
        assert len(surrogate_values) == len({pair[1:] for pair in pairs}) == len(pairs)


def test_incremental_load_preserves_surrogate_keys_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    def load_and_collect(df):
        star = StarSchema(spark, str(tmp_path))
        star.load(df, read_categories(category_files(spark, awkward_dir)))
        return [
            set(collect_tuples(table.read()))
            for table in (*star.dimensions.values(), star.facts)
        ]

    new_video = make_staged_df(spark, [{"video_id": "debut", "channel_title": "debut"}])
    batch = clean_without_dedup(raw_records(spark, awkward_dir)).unionByName(new_video)
    initial_tables = load_and_collect(staged_rows(spark, awkward_dir))
    updated_tables = load_and_collect(batch)
    assert all(
        before < after for before, after in zip(initial_tables[:3], updated_tables)
    )
    assert load_and_collect(batch) == updated_tables
