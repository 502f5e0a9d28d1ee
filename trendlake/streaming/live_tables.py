"""Tables maintained incrementally from a stream of staged rows.

Each class stores one table at ``path``. ``writer`` builds a stream writer, which the caller starts
after setting a checkpoint location; ``read`` returns the table as of the last completed batch.
A table is tied to one checkpoint, because its versions are that query's batch IDs.

Chart rows can arrive weeks late and must still be counted, so no watermarks are used. State holds
one entry per result key, and rows are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, explode, lit, struct, unix_date
from pyspark.sql.streaming import DataStreamWriter

from trendlake.operators import analytics
from trendlake.operators.relational import aliased_exprs
from trendlake.plans.publishing import ProcessedZone, write_tables
from trendlake.sources import storage
from trendlake.sources.database import Database
from trendlake.sources.versioned import VersionedTable

MILESTONES = (100_000, 1_000_000, 10_000_000, 100_000_000)


class _LivePublishedTable:
    """A published table that each batch overwrites in ``zone`` and, if given, in ``database``.

    ``zone`` defaults to the ``processed`` directory alongside the state under ``path``.
    """

    TABLE: str
    KEYS: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: ProcessedZone | None = None,
        database: Database | None = None,
    ):
        self._spark, self._database = spark, database
        self._zone = zone or ProcessedZone(f"{path}/processed")
        schema = analytics.PUBLISHED_TABLES[self.TABLE].schema
        self._state = VersionedTable(spark, path, schema, self.KEYS)
        # Create the directory so a new table reads as empty before the first batch.
        storage.make_folder(storage.resolve_uri(spark, self._zone.location(self.TABLE)))

    def read(self) -> DataFrame:
        return self._zone.read(self._spark, self.TABLE)

    def _publish(self) -> None:
        table_builders = {self.TABLE: self._state.read}
        write_tables(
            self._spark, table_builders, self._zone, self._database, side_by_side=False
        )


class LiveChannelStatistics(_LivePublishedTable):
    """Maintain ``channel_statistics``, updating only the channels affected by each batch."""

    TABLE, KEYS = "channel_statistics", ("channel_title",)
    INPUT = ("channel_title", "views", "likes", "comment_count")

    def writer(self, staged: DataFrame) -> DataStreamWriter:
        stream_writer = analytics.channel_totals(staged).writeStream.outputMode(
            "update"
        )
        return stream_writer.foreachBatch(self._merge)

    def _merge(self, updates_df: DataFrame, batch_id: int) -> None:
        self._state.upsert(updates_df, batch_id)
        self._publish()


class LiveHighEngagement(_LivePublishedTable):
    """Maintain ``high_engagement_videos`` by ranking each batch together with the stored top N.

    The stored top N rows are the only state.
    """

    TABLE = "high_engagement_videos"
    INPUT = (
        "video_id",
        "title",
        "channel_title",
        "views",
        "likes",
        "dislikes",
        "comment_count",
    )

    def writer(self, staged: DataFrame) -> DataStreamWriter:
        return analytics.with_engagement_rate(staged).writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self._state.read(before=batch_id).unionByName(batch_df)
        top_df = analytics.top_rows(
            candidates_df, "engagement_rate", analytics.TOP_ROWS
        )
        self._state.replace(top_df, batch_id)
        self._publish()


class LiveViewMilestones:
    """Track the first date each video was seen at each view milestone, correcting for late data."""

    INPUT = ("video_id", "trending_date", "views")

    def __init__(
        self, spark: SparkSession, path: str, milestones: Sequence[int] = MILESTONES
    ):
        schema = "video_id string, milestone bigint, reached_on date, views_then bigint"
        self._table = VersionedTable(spark, path, schema, ["video_id", "milestone"])
        self._milestones = list(milestones)

    def writer(self, staged: DataFrame) -> DataStreamWriter:
        milestone = explode(lit(self._milestones).cast("array<bigint>"))
        first_reached_df = (
            staged.withColumn("milestone", milestone)
            .where("views >= milestone")
            .groupBy("video_id", "milestone")
            .agg(*aliased_exprs(first="min(struct(trending_date, -views AS negated))"))
            .selectExpr(
                "*", "first.trending_date AS reached_on", "-first.negated AS views_then"
            )
        )
        return first_reached_df.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )

    def read(self) -> DataFrame:
        return self._table.read()


class LiveChannelSessions:
    """Sessionize each channel's chart appearances, splitting on gaps longer than ``max_gap_days``.

    Spark's session windows would either drop late rows or rewrite every session in every batch.
    Instead, a channel's sessions are stored in one row, bounded in size by the date range, and a
    batch rewrites only its own channels. Sessions merged by a late row thus leave no stale rows.
    """

    INPUT = ("channel_title", "trending_date", "views")

    def __init__(self, spark: SparkSession, path: str, max_gap_days: int = 3):
        session_fields = (
            "start_date: date, end_date: date, row_count: bigint, peak_views: bigint"
        )
        schema = f"channel_title string, spells array<struct<{session_fields}>>"
        self._table = VersionedTable(spark, path, schema, ["channel_title"])
        self._max_gap_days = max_gap_days

    def writer(self, staged: DataFrame) -> DataStreamWriter:
        return staged.where("channel_title IS NOT NULL").writeStream.foreachBatch(
            self._merge
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr("channel_title", "inline(spells)")

    def _merge(self, staged: DataFrame, batch_id: int) -> None:
        daily_df = staged.groupBy(
            "channel_title",
            *aliased_exprs(start_date="trending_date", end_date="trending_date"),
        ).agg(*aliased_exprs(row_count="count(*)", peak_views="max(views)"))
        existing_df = self._table.read(before=batch_id).join(
            daily_df, "channel_title", "left_semi"
        )
        intervals_df = existing_df.selectExpr(
            "channel_title", "inline(spells)"
        ).unionByName(daily_df)

        channel_window = Window.partitionBy("channel_title").orderBy(
            unix_date("start_date")
        )
        previous_end = F.max("end_date").over(
            channel_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = intervals_df.withColumn(
            "after_gap", datediff("start_date", previous_end) > self._max_gap_days
        ).withColumn("spell_no", count_if("after_gap").over(channel_window))
        sessions_df = sessionized_df.groupBy("channel_title", "spell_no").agg(
            struct(
                *aliased_exprs(
                    start_date="min(start_date)",
                    end_date="max(end_date)",
                    row_count="sum(row_count)",
                    peak_views="max(peak_views)",
                )
            ).alias("spell")
        )
        updates_df = sessions_df.groupBy("channel_title").agg(
            *aliased_exprs(spells="collect_list(spell)")
        )
        self._table.upsert(updates_df, batch_id)
