"""Tag analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import sketches, tags
from trendlake.queries.inputs import staged_rows


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tags in each category by video count."""
    return tags.top_tags_by_category(staged_rows(spark, data_dir))


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of tag pairs that co-occur in at least five videos."""
    return tags.pair_affinity(staged_rows(spark, data_dir))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each tag in the tag co-occurrence graph."""
    return tags.centrality(staged_rows(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that make up at least 0.2% of all tag occurrences, with a 0.05% error bound."""
    return sketches.frequent_tags(staged_rows(spark, data_dir))
