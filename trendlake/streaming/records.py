"""Streaming jobs on raw chart records."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, trunc
from pyspark.sql.streaming import DataStreamWriter

from trendlake.functions.fields import extract_feed_country, parse_integer
from trendlake.functions.times import parse_trending_date, utc_date
from trendlake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    normalise,
    to_staged,
)
from trendlake.operators.relational import filter_without_pushdown, aliased_exprs
from trendlake.schema import RAW_SCHEMA
from trendlake.scratch import intermediate_folder, scoped_intermediates
from trendlake.shipping import ship_package
from trendlake.sources import storage
from trendlake.sources.staging import append_staging, read_staging
from trendlake.sources.tables import load_table, save_table
from trendlake.sources.versioned import VersionedTable


class LiveStaging:
    """Clean and deduplicate a stream of raw records, appending each to staging exactly once.

    A duplicate may arrive in any later batch, so the state store holds a 32-byte fingerprint of
    every staged row; see ``trendlake.session.ROCKSDB_STATE_SETTINGS``. The staging zone is shared
    with batch jobs and may already contain rows. Every micro-batch adds files, which
    ``compact_staging`` merges.
    """

    def __init__(
        self, spark: SparkSession, zone: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._zone = storage.resolve_uri(spark, zone)
        self._rules = rules

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        ship_package(self._spark)
        storage.make_folder(self._zone)
        fingerprinted_df = normalise(raw_df, self._rules).selectExpr(
            "*", "unhex(sha2(to_json(struct(*)), 256)) AS fingerprint"
        )
        valid_df = to_staged(fingerprinted_df, self._rules)
        deduplicated_df = valid_df.mapInArrow(
            _deduplicate_map_side, valid_df.schema
        ).dropDuplicates(["fingerprint"])
        return deduplicated_df.drop("fingerprint").writeStream.foreachBatch(
            self._append
        )

    def read(self) -> DataFrame:
        return read_staging(self._spark, self._zone)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch and append it to staging.

        Replayed batches must be materialized too, as the state store only records rows that are
        evaluated.

        Adaptive query execution (AQE) is disabled in a stateful stream's session, so a direct
        write would produce one file per state partition per source. Reloading the batch in the
        job's own session lets each source's rows be coalesced.
        """
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scoped_intermediates():
            batch_dir = intermediate_folder(self._spark, "batch")
            save_table(batch_df, batch_dir)
            materialized_df = load_table(self._spark, batch_dir, schema=batch_df.schema)
            append_staging(materialized_df, self._zone, f"{query_id}-{batch_id}")


def _deduplicate_map_side(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by fingerprint before the shuffle.

    Streaming deduplication has no map-side step, so otherwise every copy of a row would be
    shuffled to the same task.
    """
    for batch in batches:
        fingerprints = batch["fingerprint"]
        yield batch.take(pc.index_in(pc.unique(fingerprints), fingerprints))


class LiveWeeklyArrivals:
    """Count records per country and chart week, and route late records to a side table.

    A record is late if it landed more than ``grace_days`` after its own chart date. A watermark
    would compare it with other records instead, so one far-future date would make all the rest
    late.
    """

    def __init__(self, spark: SparkSession, path: str, grace_days: int = 14):
        schema = (
            "country string, week_start date, "
            "on_time_rows bigint, late_rows bigint, on_time_views bigint"
        )
        self._spark = spark
        self._weeks = VersionedTable(spark, f"{path}/weeks", schema)
        self._late = f"{path}/late_records"
        self._grace_days = grace_days

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        dated_df = filter_without_pushdown(
            raw_df.withColumn("day", parse_trending_date("trending_date")),
            "day IS NOT NULL",
        )
        return dated_df.withColumns(
            {
                "country": extract_feed_country("source_file"),
                "week_start": trunc("day", "week"),
                "late": datediff(utc_date("landed_at"), "day") > self._grace_days,
                "view_count": parse_integer("views"),
            }
        ).writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self._weeks.read()

    def late_records(self) -> DataFrame:
        """Return the late records in their raw form."""
        return load_table(self._spark, self._late, schema=RAW_SCHEMA).drop("batch")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.where("late").drop(
            "day", "country", "week_start", "late", "view_count"
        )
        save_table(late_df, f"{self._late}/batch={batch_id}")

        increments_df = batch_df.selectExpr(
            "country",
            "week_start",
            "bigint(NOT late) AS on_time_rows",
            "bigint(late) AS late_rows",
            "if(late, NULL, view_count) AS on_time_views",
        )
        weekly_groups = (
            self._weeks.read(before=batch_id)
            .union(increments_df)
            .groupBy("country", "week_start")
        )
        sum_exprs = {
            name: f"sum({name})"
            for name in ("on_time_rows", "late_rows", "on_time_views")
        }
        self._weeks.replace(weekly_groups.agg(*aliased_exprs(**sum_exprs)), batch_id)
