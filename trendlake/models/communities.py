"""Detect communities of channels that cover similar subjects.

Comparing channels pairwise would be quadratic for popular tags, so this uses a bipartite
channel-tag graph. Tags and channels are alternately assigned to the community with the highest
bipartite modularity gain (Barber, "Modularity and community detection in bipartite networks",
2007). The number of communities doesn't need to be specified, and no single community dominates.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log1p

from trendlake.operators.ranking import top_per_group
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.operators.tags import tag_uses
from trendlake.scratch import materialize


def channel_communities(
    staged: DataFrame, min_gain: float = 0.01, num_top_tags: int = 5
) -> DataFrame:
    """Assign channels to communities, returning one row per channel.

    ``community`` is named after its most connected channel, and ``community_tags`` lists its most
    distinctive tags. ``affinity`` is the fraction of the channel's tag weight within its community.
    A channel with no shared tags forms a singleton community with null affinity. The search stops
    when an iteration over tags and channels improves modularity by at most ``min_gain``.
    """
    valid_rows = staged.where("channel_title IS NOT NULL")
    channels = valid_rows.select("channel_title").distinct()
    edges = _with_degrees(_build_channel_tag_edges(valid_rows, channels))
    total_weight = edges.selectExpr("coalesce(sum(weight), 1)").first()[0]

    channel_labels = edges.groupBy("channel_title").agg(
        *aliased_exprs(label="max_by(tag, struct(appeal, tag))", degree="sum(weight)")
    )
    channel_labels = materialize(channel_labels, "communities")
    modularity, gain = 0.0, math.inf
    while gain > min_gain:
        tag_labels = _assign_best_labels(
            edges, channel_labels, "channel_title", "tag", total_weight
        )
        channel_labels = _assign_best_labels(
            edges, tag_labels, "tag", "channel_title", total_weight
        )
        new_modularity = (
            channel_labels.selectExpr("coalesce(sum(gain), 0)").first()[0]
            / total_weight
        )
        modularity, gain = new_modularity, new_modularity - modularity

    top_tags = top_per_group(tag_labels, ["label"], [desc("gain"), "tag"], num_top_tags)
    community_tags = top_tags.groupBy("label").agg(
        *aliased_exprs(
            community_tags="array_join(sort_array(collect_list(struct(place, tag))).tag, '|')"
        )
    )
    communities = channel_labels.groupBy("label").agg(
        *aliased_exprs(
            leader="max_by(channel_title, struct(inside, channel_title))",
            size="count(*)",
        )
    )
    memberships = null_safe_join(
        channel_labels, communities.join(community_tags, "label", "left"), ["label"]
    )
    return channels.join(memberships, "channel_title", "left").selectExpr(
        "channel_title",
        "coalesce(leader, channel_title) AS community",
        "coalesce(size, 1) AS community_size",
        "coalesce(community_tags, '') AS community_tags",
        "inside / degree AS affinity",
    )


def _build_channel_tag_edges(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Build weighted channel-tag edges for tags used by more than one channel.

    Weights follow TF-IDF: they grow with the channel's video count for the tag and with the tag's
    rarity. They are integers, so sums don't depend on summation order. ``appeal`` selects each
    channel's initial label, favouring tags that are neither very rare nor very common.
    """
    channel_tags = tag_uses(staged, "channel_title", "video_id").groupBy(
        "channel_title", "tag"
    )
    channel_tags = channel_tags.agg(*aliased_exprs(videos="count(*)"))
    shared_tags = (
        channel_tags.groupBy("tag")
        .agg(*aliased_exprs(users="count_if(videos > 0)"))
        .where("users > 1")
    )
    idf = log1p(channels.selectExpr("count(*)").scalar() / col("users"))
    return null_safe_join(
        channel_tags, shared_tags.withColumn("rarity", idf), ["tag"]
    ).selectExpr(
        "channel_title",
        "tag",
        "ceil(100 * log1p(videos) * rarity) AS weight",
        "videos * ln(users) * rarity AS appeal",
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add the weighted degree of both endpoints to each edge and materialize the result."""
    enriched = edges = materialize(edges, "channel-tags")
    for node_col in ("channel_title", "tag"):
        degrees = edges.groupBy(node_col).agg(
            F.sum("weight").alias(f"{node_col}_degree")
        )
        enriched = null_safe_join(enriched, degrees, [node_col], "left")
    return materialize(enriched, "channel-tags")


def _assign_best_labels(
    edges: DataFrame, labels: DataFrame, src_col: str, dst_col: str, total_weight: int
) -> DataFrame:
    """Assign each ``dst_col`` node the neighbouring label with the highest modularity gain."""
    volumes = labels.groupBy("label").agg(
        *aliased_exprs(volume=f"sum(degree) / {total_weight}")
    )
    src_labels = null_safe_join(labels.select(src_col, "label"), volumes, ["label"])
    degree_expr = f"max({dst_col}_degree)"
    candidates = (
        edges.join(src_labels, src_col)
        .groupBy(dst_col, "label")
        .agg(
            *aliased_exprs(
                inside="sum(weight)",
                degree=degree_expr,
                chance=f"{degree_expr} * max(volume)",
            )
        )
        .withColumn("gain", expr("inside - chance"))
    )
    best_labels = candidates.groupBy(dst_col).agg(
        *aliased_exprs(best="max(struct(gain, label, inside, degree))")
    )
    return materialize(best_labels.select(dst_col, "best.*"), "communities")
