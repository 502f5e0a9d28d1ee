"""Incrementally maintain the published tables by tracking each source file's contribution.

Redelivering a file retracts its previous rows. Every update is idempotent and can be interrupted
at any point and rerun without double-counting rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from trendlake.functions.metrics import engagement_rate
from trendlake.operators.analytics import PUBLISHED_TABLES, TOP_ROWS, top_rows
from trendlake.operators.relational import null_safe_join, aliased_exprs, union_all
from trendlake.plans.publishing import ProcessedZone, write_tables
from trendlake.schema import COUNT_FIELDS
from trendlake.scratch import materialize
from trendlake.sources.database import Database
from trendlake.sources.versioned import DELETED_COLUMN, VersionedTable

# Group keys for each summary table, as SQL expressions over the staged columns.
SUMMARIES = {
    "channel_statistics": {"channel_title": "channel_title"},
    "category_performance": {"category_id": "category_id"},
    "trending_patterns": {
        "year": "year(trending_date)",
        "month": "month(trending_date)",
    },
}
# Ranking column for each top-N table.
TOP_LISTS = {
    "top_videos_by_views": "views",
    "high_engagement_videos": "engagement_rate",
}

_KEY_TYPES = {
    "channel_title": "string",
    "category_id": "int",
    "year": "int",
    "month": "int",
}
_SUMS = {
    "chart_rows": "count(*)",
    **{
        f"{name}_sum": f"coalesce(sum(cast({name} AS decimal(28))), 0)"
        for name in COUNT_FIELDS
    },
    **{f"{name}_rows": f"count({name})" for name in COUNT_FIELDS},
}
_METRIC_EXPRS = {
    **dict.fromkeys(("total_videos", "video_count", "trending_count"), "chart_rows"),
    "total_views": "if(views_rows > 0, bigint(views_sum), NULL)",
    "avg_views": "try_divide(double(views_sum), views_rows)",
    "avg_likes": "try_divide(double(likes_sum), likes_rows)",
    "avg_dislikes": "try_divide(double(dislikes_sum), dislikes_rows)",
    "avg_comments": "try_divide(double(comment_count_sum), comment_count_rows)",
}
_MAX_IN_FILTER_VALUES = 1000
_TOP_ROWS_WITH_BUFFER = 10 * TOP_ROWS


class SummaryLedger:
    """Sums and counts for selected ``SUMMARIES``, as group totals and per-file partial aggregates."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Sequence[str] = tuple(SUMMARIES)
    ):
        self._tables = tables
        key_types = {
            key: _KEY_TYPES[key] for table in tables for key in SUMMARIES[table]
        }
        sum_types = {
            name: "decimal(38)" if name.endswith("_sum") else "bigint" for name in _SUMS
        }
        schema = ", ".join(
            map(" ".join, {"table_name": "string", **key_types, **sum_types}.items())
        )
        self._group = ["table_name", *key_types]
        self._part = ["source_file", "table_name", *key_types]
        self._totals = VersionedTable(spark, f"{path}/totals", schema, self._group)
        self._parts = VersionedTable(
            spark, f"{path}/contributions", f"source_file string, {schema}", self._part
        )

    def start(self, staged: DataFrame) -> None:
        """Rebuild the ledger with a full load from staging."""
        version = self._totals.latest_version() + 1
        self._parts.replace(self._contributions(staged), version)
        self._totals.replace(self._added_up(self._parts.read()), version)

    def apply(self, cleaned: DataFrame, source_files: DataFrame) -> None:
        """Replace the contributions of ``source_files`` with aggregates of their ``cleaned`` rows.

        Both tables are committed at the same version, totals last. If a run is interrupted between
        the two commits, the retry reads the contributions as they were before that version.
        """
        version = self._totals.latest_version() + 1
        previous = _filter_by_sources(self._parts.read(before=version), source_files)
        retractions = previous.selectExpr(
            *self._part, *(f"-{name} AS {name}" for name in _SUMS)
        )
        deltas = materialize(
            self._contributions(cleaned).unionByName(retractions), "entries"
        )

        # max() picks the new contribution by its positive row count. A lone retraction is a delete.
        latest_sums = F.max(struct(*_SUMS)).alias("sums")
        contributions = (
            deltas.groupBy(*self._part).agg(latest_sums).select(*self._part, "sums.*")
        )
        self._parts.upsert(
            contributions.withColumn(DELETED_COLUMN, expr("chart_rows < 0")), version
        )

        affected_totals = null_safe_join(
            self._totals.read(), deltas.select(*self._group), self._group, "semi"
        )
        totals = self._added_up(affected_totals.unionByName(deltas.drop("source_file")))
        self._totals.upsert(
            totals.withColumn(DELETED_COLUMN, expr("chart_rows = 0")), version
        )

    def table(self, name: str) -> DataFrame:
        """Return a summary table with its published columns."""
        totals = self._totals.read().where(col("table_name") == name)
        return totals.select("*", *aliased_exprs(**_METRIC_EXPRS)).select(
            *PUBLISHED_TABLES[name].columns
        )

    def _contributions(self, df: DataFrame) -> DataFrame:
        """Aggregate per source and group, sorted by source for Parquet data skipping on updates."""
        return union_all(
            df.groupBy(
                "source_file",
                *aliased_exprs(table_name=f"'{table}'", **SUMMARIES[table]),
            )
            .agg(*aliased_exprs(**_SUMS))
            .sortWithinPartitions("source_file")
            for table in self._tables
        )

    def _added_up(self, contributions: DataFrame) -> DataFrame:
        return contributions.groupBy(*self._group).agg(
            *(F.sum(name).alias(name) for name in _SUMS)
        )


class ChannelLedger:
    """The published channel table, written to ``zone`` and ``database`` after every change.

    ``zone`` defaults to the ``processed`` folder under ``path``, alongside the ledger.
    """

    TABLE = "channel_statistics"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: ProcessedZone | None = None,
        database: Database | None = None,
    ):
        self._spark, self._database = spark, database
        self._zone = zone or ProcessedZone(f"{path}/processed")
        self._ledger = SummaryLedger(spark, path, [self.TABLE])

    def start(self, staged: DataFrame) -> None:
        """Rebuild and publish the table with a full load from staging."""
        self._ledger.start(staged)
        self._publish()

    def apply(self, cleaned: DataFrame, source_files: DataFrame) -> None:
        """Replace the contributions of ``source_files`` and publish, without reading staging."""
        self._ledger.apply(cleaned, source_files)
        self._publish()

    def read(self) -> DataFrame:
        return self._zone.read(self._spark, self.TABLE)

    def _publish(self) -> None:
        table_builders = {self.TABLE: lambda: self._ledger.table(self.TABLE)}
        write_tables(
            self._spark, table_builders, self._zone, self._database, side_by_side=False
        )


class TopListLedger:
    """One of the ``TOP_LISTS``, with each row's source file and a buffer of rows beyond the top N.

    The stored rows are always the highest-ranked rows in staging. If fewer than N are stored,
    staging has no other rows.
    """

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._measure = TOP_LISTS[table]
        schema = f"{PUBLISHED_TABLES[table].schema}, source_file string"
        self._list = VersionedTable(spark, path, schema)

    def start(self, staged: DataFrame) -> None:
        self._list.replace(
            top_rows(self._contenders(staged), self._measure, _TOP_ROWS_WITH_BUFFER)
        )

    def apply(
        self,
        cleaned: DataFrame,
        source_files: DataFrame,
        staged: Callable[[], DataFrame],
    ) -> None:
        """Merge ``cleaned`` into the ranking. ``staged`` is read only if the buffer is exhausted."""
        stored = self._list.read()
        retained = stored.join(source_files, "source_file", "left_anti")
        # Ranks beyond the retained row count could belong to rows that were never stored.
        limit = retained.count()
        if limit < TOP_ROWS:
            if stored.count() >= TOP_ROWS:
                self.start(staged())
                return
            limit = _TOP_ROWS_WITH_BUFFER
        candidates = self._contenders(cleaned).unionByName(retained)
        self._list.replace(top_rows(candidates, self._measure, limit))

    def table(self) -> DataFrame:
        return top_rows(self._list.read(), self._measure, TOP_ROWS).drop("source_file")

    def _contenders(self, df: DataFrame) -> DataFrame:
        return df.withColumn("engagement_rate", engagement_rate()).select(
            *self._list.columns
        )


def _filter_by_sources(df: DataFrame, source_files: DataFrame) -> DataFrame:
    """Return rows from ``source_files``. Short lists use an IN filter for Parquet pushdown."""
    file_names = [
        row.source_file for row in source_files.take(_MAX_IN_FILTER_VALUES + 1)
    ]
    if len(file_names) > _MAX_IN_FILTER_VALUES:
        return df.join(source_files, "source_file", "left_semi")
    return df.where(col("source_file").isin(file_names))
