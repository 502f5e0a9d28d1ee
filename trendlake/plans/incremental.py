"""Merge a new batch into existing tables instead of rebuilding them.

Each merge is idempotent and can be interrupted at any point without double-counting rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from trendlake.functions.ordering import (
    top_row_by,
    desc_nulls_last_key,
    date_desc_nulls_last_key,
    asc_nulls_last_key,
)
from trendlake.operators.relational import null_safe_join
from trendlake.schema import STAGED_COLUMNS, STAGED_SCHEMA
from trendlake.scratch import materialize
from trendlake.sources.tables import load_table, save_table
from trendlake.sources.versioned import VersionedTable


def preview_staging(
    staged: DataFrame, cleaned: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Return ``staged`` with the rows from ``source_files`` replaced by ``cleaned``."""
    unchanged = staged.join(source_files, "source_file", "left_anti")
    return unchanged.select(*cleaned.columns).union(cleaned)


class LatestVideos:
    """The latest state of each video in each country."""

    KEYS = ("country", "video_id")
    STATE = ("trending_date", "title", "views")

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "country string, video_id string, trending_date date, title string, views bigint, "
            "action string, merge_no bigint"
        )
        self._table = VersionedTable(spark, path, schema, self.KEYS)

    def start(self, staged: DataFrame) -> None:
        """Initialize the table with a full load from staging."""
        self._table.replace(
            self._latest(staged).selectExpr("*", "'kept' action", "-1L merge_no")
        )

    def merge(self, cleaned: DataFrame) -> None:
        """Upsert the latest row per key, unless the stored row has a later ``trending_date``."""
        version = self._table.latest_version() + 1
        stored = self._table.read().selectExpr(
            *self.KEYS, "trending_date AS stored_date"
        )
        changes = (
            null_safe_join(self._latest(cleaned), stored, self.KEYS, "left")
            .where("stored_date IS NULL OR trending_date >= stored_date")
            .selectExpr(
                "*",
                "nvl2(stored_date, 'updated', 'inserted') AS action",
                f"{version}L AS merge_no",
            )
        )
        self._table.upsert(changes, version)

    def read(self) -> DataFrame:
        """Return one row per key, with the ``action`` that the last merge applied to it."""
        action_sql = (
            f"if(merge_no = {self._table.latest_version()}, action, 'kept') AS action"
        )
        return self._table.read().selectExpr(*self.KEYS, *self.STATE, action_sql)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = top_row_by(
            self.STATE,
            date_desc_nulls_last_key("trending_date"),
            desc_nulls_last_key("views"),
            asc_nulls_last_key("title"),
        )
        return df.groupBy(*self.KEYS).agg(latest_row).select(*self.KEYS, "best.*")


class MonthlyHistory:
    """All chart rows, partitioned by year and month."""

    ENTRY = ("country", "video_id", "trending_date")

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def start(self, staged: DataFrame) -> None:
        """Overwrite the history with ``staged``. A source spans few months, so no shuffle is needed."""
        save_table(self._by_month(staged), self._path, partition_by=["year", "month"])

    def merge(self, cleaned: DataFrame) -> DataFrame:
        """Append the most viewed row for each new ``ENTRY`` key and return the appended rows.

        Only the partitions for the batch's months are read, and no existing file is rewritten.
        """
        value_columns = [name for name in STAGED_COLUMNS if name not in self.ENTRY]
        most_viewed = top_row_by(
            value_columns, desc_nulls_last_key("views"), xxhash64(*value_columns)
        )
        deduplicated = (
            cleaned.groupBy(*self.ENTRY).agg(most_viewed).select(*self.ENTRY, "best.*")
        )
        deduplicated = materialize(deduplicated, "delivered-entries")

        year_month_sql = "100 * year(trending_date) + month(trending_date)"
        months = deduplicated.selectExpr(f"collect_set({year_month_sql})").first()[0]
        existing_keys = (
            self.read()
            .where(expr("100 * year + month").isin(months))
            .select(*self.ENTRY)
        )
        new_rows = materialize(
            null_safe_join(
                deduplicated, existing_keys.distinct(), self.ENTRY, "left_anti"
            ),
            "added",
        )
        rebalanced = self._by_month(new_rows).hint("rebalance", "year", "month")
        rebalanced.write.parquet(self._path, "append", ["year", "month"])
        return new_rows

    def read(self) -> DataFrame:
        return load_table(
            self._spark, self._path, schema=f"{STAGED_SCHEMA}, year int, month int"
        )

    @staticmethod
    def _by_month(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *STAGED_COLUMNS,
            "year(trending_date) AS year",
            "month(trending_date) AS month",
        )
