"""Tests for landing files and archives in the raw zone."""

import io
import os

import pytest

from tests import by_hand
from tests.awkward_data import BASE_TIMESTAMP, generate_tables, zip_bytes
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_tuples,
    snapshot_files,
)
from trendlake.plans import landing
from trendlake.plans.landing import land_archives, land_files, summarize_manifest
from trendlake.sources import archives as zip_reading
from trendlake.sources.archives import SPLIT_BYTES, StorageReadError, list_archives
from trendlake.sources.categories import load_documents, invalid_documents
from trendlake.sources.files import list_files


def read_landed_files(zone):
    files = snapshot_files(zone / "video") | snapshot_files(zone / "category")
    return {name: content for name, (content, _) in files.items()}


def make_feed_files_df(spark, **contents):
    rows = [
        {"file_name": n, "landed_at": BASE_TIMESTAMP, "content": c}
        for n, c in contents.items()
    ]
    return make_input_df(spark, "feed_files", rows)


@pytest.mark.parametrize("share_bytes", [300, SPLIT_BYTES])
def test_extracts_latest_valid_members_without_path_traversal(
    spark, tmp_path, share_bytes
):
    archives = generate_tables()["feed_archives"]
    zone = tmp_path / "lake" / "raw"
    expected_manifest, expected_files = by_hand.expected_archive_extraction(archives)
    for _ in range(2):
        archives_df = make_input_df(spark, "feed_archives", archives)
        manifest_df = land_archives(archives_df, zone, share_bytes=share_bytes)
        assert_same_rows(collect_tuples(manifest_df), expected_manifest)
        assert read_landed_files(zone) == expected_files
    assert os.listdir(tmp_path / "lake") == ["raw"]
    assert not list(tmp_path.rglob("outside.csv")) and not snapshot_files(
        zone / "_drafts"
    )


def test_archives_are_ordered_by_modification_time(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, mtime in (("a.zip", 2000), ("b.zip", 1000)):
        (tmp_path / "in" / name).write_bytes(zip_bytes(("x.csv", name)))
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    manifest_df = land_archives(list_archives(spark, tmp_path / "in"), tmp_path / "raw")
    statuses = collect_tuples(manifest_df.select("archive_id", "status"))
    assert_same_rows(statuses, [("a.zip", "landed"), ("b.zip", "replaced")])
    assert read_landed_files(tmp_path / "raw") == {"x.csv": b"a.zip"}


def test_landing_overwrites_files_and_optionally_replaces_zone(spark, tmp_path):
    land_files(make_feed_files_df(spark, **{"a.csv": b"1", "b.json": b"1"}), tmp_path)
    land_files(make_feed_files_df(spark, **{"a.csv": b"2"}), tmp_path)
    assert read_landed_files(tmp_path) == {"a.csv": b"2", "b.json": b"1"}
    land_files(
        make_feed_files_df(spark, **{"c.csv": b"3"}), tmp_path, replace_zone=True
    )
    assert read_landed_files(tmp_path) == {"c.csv": b"3"}


def test_failed_copy_does_not_block_other_files(spark, tmp_path):
    files_df = make_feed_files_df(
        spark, **{"x" * 300 + ".csv": b"1", "nul\0.csv": b"1", "fine.csv": b"12"}
    )
    manifest_df = land_files(files_df, tmp_path)
    assert collect_tuples(summarize_manifest(manifest_df)) == [("video", 3, 1, 0, 2, 2)]
    assert read_landed_files(tmp_path) == {"fine.csv": b"12"}
    assert not snapshot_files(tmp_path / "_drafts")


class FlakyFile(io.BytesIO):
    """In-memory file that raises TimeoutError once, after ``good_reads`` successful reads."""

    def __init__(self, content, good_reads):
        super().__init__(content)
        self.good_reads = good_reads

    def read(self, size=-1):
        self.good_reads -= 1
        if self.good_reads == -1:
            raise TimeoutError
        return super().read(size)


@pytest.mark.parametrize("good_reads", range(6))
def test_read_timeout_fails_task_instead_of_rejecting_member(monkeypatch, good_reads):
    flaky_file = FlakyFile(zip_bytes(("sound.csv", "content")), good_reads)
    monkeypatch.setattr(zip_reading, "open_record", lambda split: flaky_file)
    split = {
        "archive_id": 1,
        "received_at": 0,
        "share": 0,
        "last_share": 0,
        "share_bytes": 999,
    }
    with pytest.raises(StorageReadError):
        list(zip_reading._list_members(split))


def test_copy_timeout_fails_task_instead_of_rejecting_file(tmp_path):
    with pytest.raises(TimeoutError):
        landing._write_file(
            f"file://{tmp_path}", "video", "a.csv", lambda: FlakyFile(b"content", 0)
        )
    assert not snapshot_files(tmp_path)


def test_empty_input_returns_empty_manifest_and_keeps_existing_files(spark, tmp_path):
    land_files(make_feed_files_df(spark, **{"a.csv": b"1"}), tmp_path)
    assert land_files(make_feed_files_df(spark), tmp_path).isEmpty()
    assert read_landed_files(tmp_path) == {"a.csv": b"1"}


def test_invalid_category_documents_are_reported(spark, tmp_path):
    documents = {
        "cut": '{"items": [',
        "none": "{}",
        "empty": '{"items": []}',
        "ok": '{"items": [{}]}',
    }
    for name, text in documents.items():
        (tmp_path / name).write_text(text)
    assert_same_rows(
        collect_tuples(invalid_documents(load_documents(list_files(spark, tmp_path)))),
        [("cut", "invalid_json"), ("none", "no_items"), ("empty", "empty_items")],
    )
