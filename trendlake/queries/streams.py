"""Queries that replay a table through a streaming job in micro-batches, restarting it midway."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.publishing import ProcessedZone
from trendlake.queries.deliveries import new_zones, unlanded_files
from trendlake.queries.inputs import (
    feed_archives,
    feed_files,
    raw_records,
    serving_database,
    staged_rows,
)
from trendlake.scratch import new_folder
from trendlake.sources import raw_csv
from trendlake.sources.database import Database
from trendlake.streaming import live_tables, records
from trendlake.streaming.ingest import FileIngest, LiveRefresh
from trendlake.streaming.replay import replay, replay_archives, replay_files


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage files as they arrive in a raw folder, and return the ingestion report."""
    zones = new_zones(spark)
    files_df = raw_csv.filter_csv_files(feed_files(spark, data_dir))
    job = FileIngest(spark, zones.raw_video, zones.staging, zones.reports)
    manifest = replay_files(files_df, zones.raw_video, job.writer())
    job.ingest(unlanded_files(files_df, manifest, "video"))
    return job.report()


def stream_refresh_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five published tables from new and redelivered files, and return their rows."""
    zones = new_zones(spark)
    job = LiveRefresh(spark, zones, serving_database(spark))
    replay_archives(feed_archives(spark, data_dir), zones.raw, job.writer())
    job.raise_if_unpublished()
    return ProcessedZone(zones.processed).read_all(spark)


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage a stream of raw records, deduplicating across micro-batches."""
    job = records.LiveStaging(spark, new_folder(spark, "staging"))
    replay(raw_records(spark, data_dir), job.writer)
    return job.read()


def stream_weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records per country and chart week, separating out late records."""
    job = records.LiveWeeklyArrivals(spark, new_folder(spark, "weekly-arrivals"))
    replay(raw_records(spark, data_dir), job.writer, order_by="landed_at")
    return job.read()


def stream_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the channel statistics table from a stream of staged rows."""
    return _replay_staged(
        spark, data_dir, live_tables.LiveChannelStatistics, *_sinks(spark)
    )


def stream_high_engagement_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 1,000 chart rows by engagement from a stream of staged rows."""
    return _replay_staged(
        spark, data_dir, live_tables.LiveHighEngagement, *_sinks(spark)
    )


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the date on which each video first reaches each view milestone."""
    return _replay_staged(spark, data_dir, live_tables.LiveViewMilestones)


def stream_channel_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each channel's chart appearances, merging sessions that a late row connects."""
    return _replay_staged(spark, data_dir, live_tables.LiveChannelSessions)


def _sinks(spark: SparkSession) -> tuple[ProcessedZone, Database | None]:
    return ProcessedZone(new_folder(spark, "processed")), Database.from_session(spark)


def _replay_staged(
    spark: SparkSession, data_dir: str, table_cls: type, *sinks
) -> DataFrame:
    table = table_cls(spark, new_folder(spark, "live-table"), *sinks)
    replay(staged_rows(spark, data_dir).select(*table.INPUT), table.writer)
    return table.read()
