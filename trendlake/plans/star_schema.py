"""Daily chart facts with video, channel and category dimensions, for dashboard drill-downs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from trendlake.functions.ordering import (
    top_row_by,
    desc_nulls_last_key,
    asc_nulls_last_key,
)
from trendlake.operators.dashboards import category_titles
from trendlake.operators.relational import null_safe_join
from trendlake.schema import COUNT_FIELDS
from trendlake.scratch import materialize
from trendlake.session import map_concurrently
from trendlake.sources.versioned import VersionedTable

# Each dimension's schema (excluding the surrogate key) and its natural key columns.
_DIMENSIONS = {
    "video": ("video_id string", ["video_id"]),
    "channel": ("channel_title string", ["channel_title"]),
    "category": (
        "country string, category_id int, category_title string",
        ["country", "category_id"],
    ),
}
_DIMENSION_KEYS = [f"{name}_key" for name in _DIMENSIONS]
_FACT_GRAIN = ("country", "video_id", "trending_date")


class StarSchema:
    """A ``facts`` table with one row per country, video and day, and its ``dimensions``.

    Surrogate keys never change, and null is a valid natural key. Dimensions are written before
    the facts that reference them, so an interrupted load leaves no orphaned foreign keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.dimensions = {
            name: VersionedTable(
                spark,
                f"{path}/{name}",
                f"{name}_key bigint, {columns_ddl}",
                natural_key,
            )
            for name, (columns_ddl, natural_key) in _DIMENSIONS.items()
        }
        numeric_columns_ddl = ", ".join(
            f"{name} bigint" for name in (*_DIMENSION_KEYS, *COUNT_FIELDS)
        )
        self.facts = VersionedTable(
            spark,
            f"{path}/facts",
            f"country string, trending_date date, {numeric_columns_ddl}",
            ["country", "video_key", "trending_date"],
        )

    def load(self, rows: DataFrame, categories_df: DataFrame) -> None:
        """Upsert one fact per chart entry in ``rows``, using the row with the most views.

        ``categories_df`` provides the titles for new categories. The load is idempotent and
        never deletes facts.
        """
        attribute_columns = ("channel_title", "category_id")
        top_row = top_row_by(
            (*attribute_columns, *COUNT_FIELDS),
            *map(desc_nulls_last_key, COUNT_FIELDS),
            *map(asc_nulls_last_key, attribute_columns),
        )
        entries_df = materialize(
            rows.groupBy(*_FACT_GRAIN).agg(top_row).select(*_FACT_GRAIN, "best.*"),
            "entries",
        )
        titles_df = category_titles(categories_df)
        map_concurrently(
            self._spark,
            lambda name: self._admit(name, entries_df, titles_df),
            _DIMENSIONS,
        )

        facts_df = entries_df
        for dimension in self.dimensions.values():
            facts_df = null_safe_join(facts_df, dimension.read(), dimension.keys)
        _merge(self.facts, facts_df)

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions."""
        facts_df = self.facts.read()
        for surrogate_key, dimension in zip(_DIMENSION_KEYS, self.dimensions.values()):
            facts_df = null_safe_join(
                facts_df, dimension.read().drop("country"), [surrogate_key]
            )
        attribute_columns = "channel_title", "category_id", "category_title"
        return facts_df.select(
            *_FACT_GRAIN, *_DIMENSION_KEYS, *attribute_columns, *COUNT_FIELDS
        )

    def _admit(self, name: str, entries_df: DataFrame, titles_df: DataFrame) -> None:
        """Insert new dimension members with surrogate keys above the current maximum.

        Each task generates keys independently, so the sequence can have gaps.
        """
        dimension = self.dimensions[name]
        surrogate_key = f"{name}_key"
        existing_df = dimension.read()
        incoming_df = entries_df.select(*dimension.keys).distinct()
        new_members_df = null_safe_join(
            incoming_df, existing_df, dimension.keys, "left_anti"
        )
        if name == "category":
            new_members_df = new_members_df.join(titles_df, dimension.keys, "left")
        next_key = (existing_df.agg(F.max(surrogate_key)).first()[0] or 0) + 1
        _merge(
            dimension,
            new_members_df.withColumn(
                surrogate_key, monotonically_increasing_id() + next_key
            ),
        )


def _merge(table: VersionedTable, df: DataFrame) -> None:
    """Upsert ``df``. The initial load writes a snapshot, which is cheaper to read than deltas."""
    (table.replace if table.latest_version() < 0 else table.upsert)(df)
