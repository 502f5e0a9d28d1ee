"""Tests for graph algorithms and tag co-occurrence against brute-force references."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
    make_staged_df,
    read_table_rows,
)
from trendlake.operators.components import connected_components
from trendlake.operators.page_rank import page_rank
from trendlake.operators.tags import pair_affinity
from trendlake.queries import channels, tags
from trendlake.queries.statements import statement


def make_edges_df(spark, edges):
    return spark.createDataFrame(pa.table(dict(zip("abw", zip(*edges)))))


def expected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def assert_exact_page_rank(result, edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    system_matrix = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system_matrix, np.full(len(nodes), 0.15) / len(nodes))
    rows = sorted(collect_tuples(result))
    assert [row[:3] for row in rows] == list(
        zip(nodes, (weights > 0).sum(0), weights.sum(0))
    )
    assert [row[3] for row in rows] == pytest.approx(scores, rel=1e-3)
    assert sum(row[3] for row in rows) == pytest.approx(1 if rows else 0)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(1500, leaf) for leaf in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    expected = [
        (node, min(component))
        for node, component in expected_components(edges).items()
        if node > min(component)
    ]
    assert_same_rows(
        collect_tuples(connected_components(make_edges_df(spark, edges))), expected
    )


def test_channel_alias_groups(spark, data_dir):
    rows = [
        r
        for r in read_table_rows(data_dir, "trending_staged")
        if r["channel_title"] is not None
    ]
    dates_by_channel = defaultdict(list)
    channel_by_video = {}
    for row in rows:
        dates_by_channel[row["channel_title"]].append(row["trending_date"])
        channel_by_video[row["video_id"]] = row["channel_title"]
    components = expected_components(
        {(row["channel_title"], channel_by_video[row["video_id"]]) for row in rows}
    )
    expected = [
        (
            title,
            max(sorted(aliases), key=lambda name: max(dates_by_channel[name])),
            len(aliases),
            sum(len(dates_by_channel[name]) for name in aliases),
        )
        for title, aliases in components.items()
    ]
    assert_same_rows(
        collect_tuples(channels.channel_alias_groups(spark, data_dir)), expected
    )


def test_page_rank_on_slow_mixing_graphs(spark):
    star = [("hub", f"spoke {i}", 5 + i**2) for i in range(300)]
    chain = [(f"link {i}", f"link {i + 1}", 10 ** (i % 7)) for i in range(60)]
    edges = [*star, *chain, ("lone", "pair", 5)]
    assert_exact_page_rank(page_rank(make_edges_df(spark, edges)), edges)


def test_tag_centrality(spark, data_dir):
    pairs = connect_duckdb(data_dir).sql(statement("tag_pair_affinity")).fetchall()
    assert_exact_page_rank(
        tags.tag_centrality(spark, data_dir), [pair[:3] for pair in pairs]
    )


@pytest.mark.parametrize("min_shared", [1, 5])
def test_pair_affinity_counts_all_pairs_for_videos_with_many_tags(spark, min_shared):
    rng = random.Random(2)
    tag_names = [f"tag {i:02}" for i in range(60)]
    tag_lists = [
        sorted(rng.sample(tag_names, rng.choice([1, 3, 6, 6, 9, 20])))
        for _ in range(50)
    ]
    tag_lists += [tag_names, tag_names[:45]]
    staged = make_staged_df(
        spark,
        [
            {"video_id": str(i), "tags": "|".join(video_tags)}
            for i, video_tags in enumerate(tag_lists)
        ],
    )
    pair_counts = Counter(
        pair
        for video_tags in tag_lists
        for pair in itertools.combinations(video_tags, 2)
    )
    result = pair_affinity(staged, min_shared, wide_tags=6).drop(
        "videos_a", "videos_b", "lift"
    )
    assert_same_rows(
        collect_tuples(result),
        [(*pair, n) for pair, n in pair_counts.items() if n >= min_shared],
    )
