"""Tests that sketch estimates stay within their documented error bounds."""

import bisect
from collections import defaultdict

import pytest

from tests.support import connect_duckdb, collect_tuples, read_table_rows
from trendlake.operators import sketches
from trendlake.queries import charts, tags
from trendlake.queries.statements import statement


def assert_heavy_hitters(result_df, counts):
    total = sum(counts.values())
    rows = collect_tuples(result_df)
    assert {tag for tag, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for tag, estimate, reported_total in rows:
        assert reported_total == total and counts[tag] >= 0.0015 * total
        assert abs(estimate - counts[tag]) <= 0.0005 * total


def assert_quantiles(result_df, category_views):
    views = defaultdict(list)
    for category, view_count in sorted(category_views, key=lambda pair: pair[1]):
        views[category].append(view_count)
    rows = collect_tuples(result_df)
    assert {row[:2] for row in rows} == {
        (c, pct) for c in views for pct in (25, 50, 75, 90, 99)
    }
    for category, pct, n, value in rows:
        min_rank = bisect.bisect_left(views[category], value) + 1
        max_rank = bisect.bisect_right(views[category], value)
        assert n == len(views[category]) and min_rank <= max_rank
        assert min_rank - (n / 1000 + 1) <= n * pct / 100 <= max_rank + (n / 1000 + 1)


def test_distinct_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(statement("exact_reach"))
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    rows = collect_tuples(charts.approx_distinct_reach(spark, data_dir))
    assert len(rows) == len(expected)
    for row in rows:
        assert row[2] == expected[row[:2]][0]
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.05, abs=2)


def test_view_quantiles(spark, data_dir):
    rows = read_table_rows(data_dir, "trending_staged")
    category_views = [
        (row["category_id"], row["views"]) for row in rows if row["views"] is not None
    ]
    assert_quantiles(charts.approx_view_quantiles(spark, data_dir), category_views)


@pytest.mark.parametrize("least", [-5000, 2**60 + 1])
def test_view_quantiles_when_input_exceeds_sketch_capacity(spark, least):
    views_expr = f"{least} + pmod(xxhash64(id), 1000000) AS views"
    staged_df = spark.range(200_000, numPartitions=16).selectExpr(
        "int(id % 2) AS category_id", views_expr
    )
    assert_quantiles(sketches.view_quantiles(staged_df), collect_tuples(staged_df))


def test_frequent_tags(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT tag, count(*) FROM ({statement('tag_uses')}) GROUP BY 1"
    )
    assert_heavy_hitters(
        tags.approx_heavy_tags(spark, data_dir), dict(exact.fetchall())
    )


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    common_tag_expr = "floor(sqrt(pmod(xxhash64(id), 90000)))"
    ids_df = spark.range(300_000, numPartitions=5)
    staged_df = ids_df.selectExpr(f"'r' || id || '|' || {common_tag_expr} AS tags")
    counts_df = (
        staged_df.selectExpr("explode(split(tags, '[|]'))").groupBy("col").count()
    )
    assert_heavy_hitters(
        sketches.frequent_tags(staged_df), dict(collect_tuples(counts_df))
    )
