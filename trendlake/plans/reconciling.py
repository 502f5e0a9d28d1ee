"""Reconcile the published tables, since the two sinks aren't updated atomically."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trendlake.operators.analytics import PUBLISHED_TABLES, TOP_ROWS
from trendlake.operators.relational import aliased_exprs, union_all
from trendlake.plans.publishing import ProcessedZone
from trendlake.sources.database import Database

# The column holding the staged row count in each summary table. The others are top-N tables.
_ROW_COUNT_COLUMNS = {
    "channel_statistics": "total_videos",
    "category_performance": "video_count",
    "trending_patterns": "trending_count",
}


def reconcile(
    staged: DataFrame, zone: ProcessedZone, database: Database | None
) -> DataFrame:
    """Return one row per published table, with a ``consistent`` flag.

    ``rows_covered`` and ``rows_expected`` are the actual and expected numbers of staged rows
    that the table accounts for. ``only_in_parquet`` and ``only_in_database`` count the rows,
    including duplicates, that are in one sink but not the other. Both are null if no database
    is given.
    """
    spark = staged.sparkSession
    staged_row_count = staged.count()

    def reconcile_table(table: str) -> DataFrame:
        parquet_df = zone.read(spark, table)
        sink_dfs = [
            parquet_df.selectExpr("*", "1 AS in_parquet", "int(NULL) AS in_database")
        ]
        if database:
            database_df = database.read(
                spark, table, split_by=_ROW_COUNT_COLUMNS.get(table, "views")
            )
            sink_dfs.append(
                database_df.selectExpr("*", "0 AS in_parquet", "1 AS in_database")
            )
        sink_counts = union_all(sink_dfs).groupBy(*parquet_df.columns)
        sink_counts = sink_counts.agg(
            *aliased_exprs(stored="sum(in_parquet)", served="count(in_database)")
        )

        def build_extra_rows_sql(diff_sql: str) -> str:
            return (
                f"coalesce(sum(greatest({diff_sql}, 0)), 0)"
                if database
                else "bigint(NULL)"
            )

        expected_count = (
            staged_row_count
            if table in _ROW_COUNT_COLUMNS
            else min(staged_row_count, TOP_ROWS)
        )
        return sink_counts.select(
            *aliased_exprs(
                table_name=f"'{table}'",
                row_count="coalesce(sum(stored), 0)",
                rows_covered=f"coalesce(sum(stored * {_ROW_COUNT_COLUMNS.get(table, 1)}), 0)",
                rows_expected=f"{expected_count}L",
                only_in_parquet=build_extra_rows_sql("stored - served"),
                only_in_database=build_extra_rows_sql("served - stored"),
            )
        )

    is_consistent_sql = "rows_covered = rows_expected AND coalesce(only_in_parquet + only_in_database, 0) = 0"
    return union_all(map(reconcile_table, PUBLISHED_TABLES)).withColumn(
        "consistent", expr(is_consistent_sql)
    )
