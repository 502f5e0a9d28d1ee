"""Tests that streaming tables are correct after every micro-batch, including replays."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.awkward_data import SCHEMAS, SHORT_HEADER, make_raw_row, generate_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    collect_tuples,
    make_staged_df,
)
from trendlake.plans.cleaning import restage
from trendlake.plans.publishing import ProcessedZone
from trendlake.plans.reconciling import reconcile
from trendlake.plans.zones import Zones
from trendlake.queries.inputs import TABLES
from trendlake.queries.statements import statement
from trendlake.sources import storage
from trendlake.sources.database import Database
from trendlake.sources.staging import (
    count_files_per_source,
    read_staging,
    write_staging,
)
from trendlake.streaming import live_tables, records
from trendlake.streaming.ingest import FileIngest, LiveRefresh
from trendlake.streaming.replay import with_batch_number


def catch_up(writer, tmp_path):
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()


def fail_after_batch_write(writer, tmp_path, monkeypatch, record="/versions/"):
    """Write a batch, then fail before Spark commits it, so that it is replayed on restart."""
    original_write_json = storage.write_json

    def write_and_fail(uri, value):
        original_write_json(uri, value)
        if record in uri:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "write_json", write_and_fail)
        catch_up(writer, tmp_path)


def write_inbox_file(tmp_path, table, rows, batch_id):
    (tmp_path / "inbox").mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table]),
        tmp_path / f"inbox/{batch_id}.parquet",
    )


def read_inbox_stream(spark, tmp_path, table):
    return spark.readStream.schema(TABLES[table]).parquet(str(tmp_path / "inbox"))


@pytest.mark.parametrize(
    "job_type, table, sql",
    [
        (live_tables.LiveViewMilestones, "trending_staged", "view_milestones"),
        (live_tables.LiveChannelSessions, "trending_staged", "channel_spells"),
        (records.LiveWeeklyArrivals, "trending_raw", "weekly_arrivals"),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch, job_type, table, sql):
    rows, ingested_rows = generate_tables()[table], []
    for batch_id in range(3):
        write_inbox_file(tmp_path, table, rows[batch_id::3], batch_id)
        ingested_rows += rows[batch_id::3]
        job = job_type(spark, str(tmp_path / "table"))
        writer = job.writer(read_inbox_stream(spark, tmp_path, table))
        if batch_id == 1:
            fail_after_batch_write(writer, tmp_path, monkeypatch)
        catch_up(writer, tmp_path)
        assert_matches_sql(job.read(), statement(sql), **{table: ingested_rows})
    if job_type is records.LiveWeeklyArrivals:
        assert (
            job.late_records().count()
            == job.read().selectExpr("sum(late_rows)").first()[0]
            > 0
        )


def test_deduplicates_across_restarts(spark, tmp_path):
    rows = generate_tables()["trending_raw"]
    for batch_id, batch in enumerate([rows[:300], rows]):
        write_inbox_file(tmp_path, "trending_raw", batch, batch_id)
        job = records.LiveStaging(spark, tmp_path / "staging")
        catch_up(
            job.writer(read_inbox_stream(spark, tmp_path, "trending_raw")), tmp_path
        )
        assert_matches_sql(job.read(), statement("cleaned_records"), trending_raw=batch)


@pytest.mark.parametrize(
    "job_type", [live_tables.LiveChannelStatistics, live_tables.LiveHighEngagement]
)
def test_batch_is_written_to_both_sinks(spark, tmp_path, job_type):
    rows = generate_tables()["trending_staged"]
    sinks = ProcessedZone(str(tmp_path / "processed")), Database.in_memory(spark)
    write_inbox_file(tmp_path, "trending_staged", rows, 0)
    job = job_type(spark, str(tmp_path / "state"), *sinks)
    catch_up(
        job.writer(read_inbox_stream(spark, tmp_path, "trending_staged")), tmp_path
    )
    for sink in sinks:
        assert_matches_sql(
            sink.read(spark, job.TABLE), statement(job.TABLE), trending_staged=rows
        )


def test_batch_and_streaming_jobs_share_staging_zone(spark, tmp_path, monkeypatch):
    zone = str(tmp_path / "staging")

    def read_staged_titles():
        return sorted(
            map(
                " ".join,
                collect_tuples(read_staging(spark, zone)["source_file", "title"]),
            )
        )

    def make_raw_rows(title, sources):
        return [make_raw_row(source_file=source, title=title) for source in sources]

    write_staging(
        make_staged_df(spark, [{"source_file": s, "title": "old"} for s in "ab"]), zone
    )
    write_inbox_file(tmp_path, "trending_raw", make_raw_rows("first", "bc"), 0)
    writer = records.LiveStaging(spark, zone).writer(
        read_inbox_stream(spark, tmp_path, "trending_raw")
    )
    fail_after_batch_write(writer, tmp_path, monkeypatch, record="/_appends/")
    assert read_staged_titles() == ["a old", "b old"]
    catch_up(writer, tmp_path)
    assert read_staged_titles() == ["a old", "b first", "b old", "c first"]

    write_inbox_file(
        tmp_path,
        "trending_raw",
        make_raw_rows("first", "c") + make_raw_rows("second", "b"),
        1,
    )
    catch_up(writer, tmp_path)
    assert read_staged_titles() == ["a old", "b first", "b old", "b second", "c first"]
    restage(make_input_df(spark, "trending_raw", make_raw_rows("resent", "b")), zone)
    assert read_staged_titles() == ["a old", "b resent", "c first"]


def test_each_incoming_file_is_staged_exactly_once(spark, tmp_path, monkeypatch):
    job = FileIngest(
        spark, tmp_path / "raw", tmp_path / "staging", str(tmp_path / "reports")
    )
    writer = job.writer()
    content = f"{SHORT_HEADER},views\nv,t,24.20.01,2024-01-19,5\n"
    (tmp_path / "raw" / "first.csv").write_text(content)
    catch_up(writer, tmp_path)
    assert collect_tuples(job.report()) == [("first.csv", "accepted", 1, 1, 5)]

    late_files = ["copy [1].csv", "_hidden.csv", "50%.csv"]
    for name in [*late_files, "notes.txt"]:
        (tmp_path / "raw" / name).write_text(content)
        os.utime(tmp_path / "raw" / name, (1_000_000_000, 1_000_000_000))
    (tmp_path / "raw" / "empty.csv").touch()
    fail_after_batch_write(writer, tmp_path, monkeypatch)
    catch_up(writer, tmp_path)
    expected = [(name, "accepted", 1, 1, 5) for name in ["first.csv", *late_files]]
    expected.append(("empty.csv", "missing_column", None, None, None))
    assert_same_rows(collect_tuples(job.report()), expected)


def make_trending_csv(channel, views):
    header = (
        f"{SHORT_HEADER},channel_title,category_id,views,likes,dislikes,comment_count\n"
    )
    lines = (
        f"v{n},t,24.20.{len(channel)},2024-01-19,{channel},{n % 3},{n},5,0,0\n"
        for n in views
    )
    return (header + "".join(lines)).encode()


def test_published_tables_reflect_new_resent_and_rejected_files(
    spark, tmp_path, monkeypatch
):
    zones = Zones.of(spark, tmp_path)
    database = Database.in_memory(spark)
    files = {}
    zone = ProcessedZone(zones.processed)
    batches = [
        {
            "top.csv": make_trending_csv("top", range(5000, 5600)),
            "low.csv": make_trending_csv("l", range(900)),
        },
        {"more.csv": make_trending_csv("more", range(4000, 4050))},
        {"top.csv": make_trending_csv("top", range(7)) + b'v,"never closed'},
        {"more.csv": make_trending_csv("l", range(30))},
    ]
    for batch_id, batch_files in enumerate(batches):
        writer = LiveRefresh(spark, zones, database).writer()
        for name, content in batch_files.items():
            (tmp_path / "dev/raw/video" / name).write_bytes(content)
        if batch_id == 3:
            fail_after_batch_write(
                writer, tmp_path, monkeypatch, record="/contributions/"
            )
        catch_up(writer, tmp_path)
        expected_staged = by_hand.expected_staged_rows(files := files | batch_files)
        published_df = zone.read_all(spark)
        assert_matches_sql(
            published_df, statement("published_rows"), trending_staged=expected_staged
        )
    checks_df = reconcile(read_staging(spark, zones.staging), zone, database)
    assert all(row.consistent for row in checks_df.collect())


def test_ordered_batches_do_not_overlap(spark):
    raw_df = make_input_df(spark, "trending_raw", generate_tables()["trending_raw"])
    batched_df = with_batch_number(raw_df, 3, "landed_at").select("landed_at", "batch")
    batch_ids = [batch_id for _, batch_id in sorted(collect_tuples(batched_df))]
    assert batch_ids == sorted(batch_ids) and len(set(batch_ids)) == 3


def test_batch_appends_one_file_per_small_source(spark, tmp_path):
    rows = [
        make_raw_row(source_file=source, title=f"t{n}")
        for source in "ab"
        for n in range(100)
    ]
    write_inbox_file(tmp_path, "trending_raw", rows, 0)
    zone = str(tmp_path / "staging")
    job = records.LiveStaging(spark, zone)
    catch_up(job.writer(read_inbox_stream(spark, tmp_path, "trending_raw")), tmp_path)
    assert dict(collect_tuples(count_files_per_source(spark, zone))) == {"a": 1, "b": 1}
    assert_matches_sql(job.read(), statement("cleaned_records"), trending_raw=rows)
