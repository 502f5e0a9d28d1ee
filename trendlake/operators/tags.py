"""Tag frequency and co-occurrence analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, desc, explode

from trendlake.functions.text import parse_tags
from trendlake.operators.page_rank import page_rank
from trendlake.operators.ranking import top_per_group
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.scratch import materialize

MIN_SHARED_VIDEOS = 5
WIDE_VIDEO_TAGS = 128


def tag_uses(staged: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of ``keys`` and ``tag``.

    A video repeats its tag list every day, so the lists are deduplicated before parsing.
    """
    tag_lists = staged.select(*keys, "tags").distinct()
    return tag_lists.select(*keys, explode(parse_tags("tags")).alias("tag")).distinct()


def top_tags_by_category(staged: DataFrame, k: int = 20) -> DataFrame:
    """Return each category's top ``k`` tags by video count, with their share of its videos."""
    video_tags = tag_uses(staged, "category_id", "video_id")
    tag_counts = video_tags.groupBy("category_id", "tag").agg(
        *aliased_exprs(videos="count(*)")
    )
    top_tags = top_per_group(tag_counts, ["category_id"], [desc("videos"), "tag"], k)
    category_sizes = staged.groupBy("category_id").agg(
        *aliased_exprs(size="count(DISTINCT video_id)")
    )
    return null_safe_join(top_tags, category_sizes, ["category_id"]).selectExpr(
        "category_id", "place", "tag", "videos", "videos / size AS share"
    )


def pair_affinity(
    staged: DataFrame,
    min_shared: int = MIN_SHARED_VIDEOS,
    wide_tags: int = WIDE_VIDEO_TAGS,
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_shared`` videos, with their lift.

    Counts are exact for any number of tags per video. Tags on too few videos can't qualify and
    are pruned first. Wide videos, those with more than ``wide_tags`` tags, are never collected
    in a single task: see :func:`_count_with_wide_videos`.
    """
    video_tags = materialize(tag_uses(staged, "video_id"), "video-tags")
    tag_counts = (
        video_tags.groupBy("tag")
        .agg(*aliased_exprs(videos="count(*)"))
        .where(f"videos >= {min_shared}")
    )
    tag_counts = materialize(tag_counts, "common-tags")
    tags_per_video = video_tags.groupBy("video_id").agg(
        *aliased_exprs(width="count(*)")
    )
    tagged_video_count, max_tags = tags_per_video.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()

    frequent_video_tags = video_tags.join(tag_counts, "tag", "left_semi")
    if max_tags > wide_tags:
        wide_videos = materialize(
            tags_per_video.where(f"width > {wide_tags}"), "wide-videos"
        )
        pair_counts = _count_with_wide_videos(
            frequent_video_tags, wide_videos, min_shared, wide_tags
        )
    else:
        pair_counts = _sum_pair_counts(_short_list_pairs(frequent_video_tags))
    return (
        pair_counts.where(f"shared_videos >= {min_shared}")
        .join(tag_counts.toDF("tag_a", "videos_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "videos_b"), "tag_b")
        .selectExpr(
            "tag_a",
            "tag_b",
            "shared_videos",
            "videos_a",
            "videos_b",
            f"shared_videos * {tagged_video_count}D / (double(videos_a) * videos_b) AS lift",
        )
    )


def centrality(staged: DataFrame, min_shared: int = MIN_SHARED_VIDEOS) -> DataFrame:
    """Compute the PageRank of each tag in the tag co-occurrence graph."""
    edges = pair_affinity(staged, min_shared).select("tag_a", "tag_b", "shared_videos")
    return page_rank(edges).withColumnRenamed("node", "tag")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("tag_a", "tag_b").agg(
        *aliased_exprs(shared_videos="sum(shared_videos)")
    )


def _short_list_pairs(video_tags: DataFrame) -> DataFrame:
    """Generate pairs from tag lists of bounded length, expanding each distinct list only once."""
    tag_lists = video_tags.groupBy("video_id").agg(
        *aliased_exprs(tags="sort_array(collect_list(tag))")
    )
    tag_lists = (
        tag_lists.where("size(tags) > 1")
        .groupBy("tags")
        .agg(*aliased_exprs(shared_videos="count(*)"))
    )
    return tag_lists.selectExpr("*", "posexplode(tags) AS (i, tag_a)").selectExpr(
        "tag_a", "explode(slice(tags, i + 2, size(tags))) AS tag_b", "shared_videos"
    )


def _count_with_wide_videos(
    video_tags: DataFrame, wide_videos: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Count tag co-occurrences using prefix filtering (Chaudhuri et al., ICDE 2006).

    Each tag's ``min_shared - 1`` widest videos are excluded from candidate generation. A qualifying
    pair still co-occurs in its narrowest shared video, so no pair is missed, while a video with
    nearly every tag generates no candidates. The excluded videos are then checked per candidate.
    """
    wide_video_tags = materialize(
        video_tags.join(wide_videos, "video_id"), "wide-video-tags"
    )
    widest_first = [desc("width"), "video_id"]
    excluded = top_per_group(wide_video_tags, ["tag"], widest_first, min_shared - 1)
    excluded = excluded.groupBy("tag").agg(
        *aliased_exprs(aside="collect_list(video_id)")
    )
    excluded = materialize(excluded, "set-aside")

    # Split each wide video's remaining tags into blocks to spread the self-join across tasks.
    remaining = (
        wide_video_tags.join(excluded, "tag", "left")
        .where("aside IS NULL OR NOT array_contains(aside, video_id)")
        .selectExpr("video_id", "tag", f"width div {block_size} AS blocks")
    )
    left = remaining.selectExpr(
        "video_id", "tag AS tag_a", "pmod(xxhash64(tag), blocks) AS block"
    )
    right = remaining.selectExpr(
        "video_id", "tag tag_b", "explode(sequence(0, blocks - 1)) block"
    )
    wide_pairs = left.join(right, ["video_id", "block"]).where("tag_a < tag_b")
    narrow_pairs = _short_list_pairs(
        video_tags.join(wide_videos, "video_id", "left_anti")
    )
    candidates = _sum_pair_counts(
        narrow_pairs.union(wide_pairs.selectExpr("tag_a", "tag_b", "1"))
    )
    candidates = materialize(candidates, "tag-pairs")

    lookups = (
        candidates.join(excluded.toDF("tag_a", "of_a"), "tag_a", "left")
        .join(excluded.toDF("tag_b", "of_b"), "tag_b", "left")
        .withColumns({name: coalesce(name, array()) for name in ("of_a", "of_b")})
        .where(f"shared_videos + size(array_union(of_a, of_b)) >= {min_shared}")
        .selectExpr("*", "explode(array_union(of_a, of_b)) AS video_id")
        .selectExpr("*", "if(array_contains(of_a, video_id), tag_b, tag_a) AS tag")
    )
    confirmed = lookups.join(wide_video_tags, ["video_id", "tag"], "left_semi")
    return _sum_pair_counts(
        candidates.union(confirmed.selectExpr("tag_a", "tag_b", "1"))
    )
