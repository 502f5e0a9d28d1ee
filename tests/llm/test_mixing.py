"""Tests for cube sampling invariants and for source mixing against reference targets."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents_df,
    collect_dicts,
)
from tests.support import assert_same_rows, collect_tuples, read_table_rows
from trendlake.llm import queries
from trendlake.llm.kernels import cube
from trendlake.llm.mixing import mix_sources, build_mixing_plan


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(weights.values()) or 1,
        )
        over_cap = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: float(budget_per_weight * weight)
                for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(rows, texts, sources, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source in sources.items():
        sizes[source] += len(ascii_words(texts[doc_id]))
    targets = expected_targets(sizes)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        source = sources[row["doc_id"]]
        assert row["size"] == len(ascii_words(texts[row["doc_id"]]))
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in range(0, 3 * row["size"] + 1, row["size"] or 1)
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=tolerance, abs=2)


@pytest.mark.parametrize(
    "sizes", [[900, 70, 50, 50, 20, 9, 3, 0], [5] * 8, [40] + [5] * 7]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng, sizes, probabilities = (
        np.random.default_rng(0),
        np.array(sizes, float),
        np.linspace(0.1, 0.8, 8),
    )
    samples = np.array(
        [cube.run_flight_phase(probabilities, sizes, 2, rng) for _ in range(1500)]
    )
    assert max(len(cube.undecided_indices(sample)) for sample in samples) <= 2
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_multilevel_sampling_balances_dominant_source_and_is_deterministic(spark):
    rng = random.Random(1)
    sources = ["B"] * 1500 + ["a", "é", None, "Z"] * 150 + ["", "b"] * 8
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in sources] + [
        *EDGE_CASE_TEXTS,
        None,
    ]
    sources += ["B"] * len(EDGE_CASE_TEXTS) + ["wordless"]
    plan, repartitioned_plan = (
        build_mixing_plan(
            make_documents_df(spark, texts, sources=sources, partitions=num_partitions)
        )
        for num_partitions in (1, 5)
    )
    rows = collect_dicts(plan)
    assert_mix_matches_targets(
        rows, dict(enumerate(texts)), dict(enumerate(sources)), tolerance=0.005
    )
    dominant_rows = [row for row in rows if row["source"] == "B"]
    expected_docs = (
        len(dominant_rows)
        * dominant_rows[0]["target"]
        / dominant_rows[0]["source_size"]
    )
    assert sum(row["copies"] for row in dominant_rows) == pytest.approx(
        expected_docs, abs=4
    )
    assert_same_rows(
        collect_tuples(repartitioned_plan), [tuple(row.values()) for row in rows]
    )

    small_chunk_plan = build_mixing_plan(
        make_documents_df(spark, texts, sources=sources), chunk_docs=64
    )
    (sampled_size,) = (
        small_chunk_plan.where("source = 'B'").selectExpr("sum(taken)").first()
    )
    assert (
        abs(sampled_size - dominant_rows[0]["target"])
        <= max(row["size"] for row in dominant_rows) / 2
    )


def test_mix_sources_with_custom_weights_and_duplicate_rows(spark):
    docs = make_documents_df(
        spark, ["a b"] * 6, [1, 1, 2, 3, 4, 5], sources=[*"xxyyyz"]
    )
    weights = spark.createDataFrame([("x", 2), ("y", 1)], "source string, weight int")
    copy_counts = Counter(
        collect_tuples(mix_sources(docs, weights=weights)["source", "copy_number"])
    )
    assert copy_counts == {("x", 1): 2, ("x", 2): 2, ("y", 1): 2}


def test_source_mix_query_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    texts, sources = (
        {row["doc_id"]: row[column] for row in rows} for column in ("text", "source")
    )
    assert_mix_matches_targets(
        collect_dicts(queries.source_mix(spark, sample_dir)),
        texts,
        sources,
        tolerance=0.01,
    )
