"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples, read_table_rows
from trendlake.llm import queries
from trendlake.llm.jaccard import JaccardJoin
from trendlake.llm.kernels.incidence import IncidenceMatrix, count_overlaps


def expected_clusters(ids, texts, shingle_size=5, threshold_pct=80):
    shingles = {}
    for doc_id, words in zip(ids, map(ascii_words, texts)):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {hash(tuple(words[i : i + shingle_size])) for i in starts}
    clusters = {doc_id: {doc_id} for doc_id in ids}
    degrees = dict.fromkeys(ids, 0)
    for a, b in itertools.combinations(
        sorted(ids, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        is_candidate = shingles[a] and 100 * len(shingles[a]) >= threshold_pct * len(
            shingles[b]
        )
        if is_candidate and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in ids
    ]


def test_count_overlaps_matches_dense_matrix_product():
    rng = np.random.default_rng(0)
    densities = rng.choice([0.005, 0.5], 9000)
    left = rng.random((150, 9000)) < densities
    right = rng.random((90, 9000)) < densities
    product = count_overlaps(
        IncidenceMatrix(150, *left.nonzero()), IncidenceMatrix(90, *right.nonzero())
    )
    assert (product == left.astype(float) @ right.T.astype(float)).all()


@pytest.mark.parametrize(
    "join", [JaccardJoin(stripe_docs=3), JaccardJoin(2, 50, stripe_docs=40)]
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    rng = random.Random(3)
    base = random_text(rng, 120)
    words = random_text(rng, 400).split()
    template = random_text(rng, 90)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[base.upper()] * 5]
    texts += [
        replace_random_words(rng, base, rng.choice([1, 2, 2, 3])) for _ in range(70)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 120, 8)]
    texts += [f"{template} {random_text(rng, rng.randint(8, 22))}" for _ in range(60)]
    # The first pair has a Jaccard similarity of exactly 80%; the second is just below that.
    texts += [" ".join(words[300:stop]) for stop in (312, 314)]
    texts += [" ".join(words[350:stop]) for stop in (369, 373)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    result = join.classes(make_documents_df(spark, texts, ids), count_links=True)
    assert_same_rows(
        collect_tuples(result), expected_clusters(ids, texts, join.words, join.percent)
    )


def test_star_shaped_cluster_skips_full_tile_comparison(spark, monkeypatch):
    rng = random.Random(5)
    base = random_text(rng, 100)
    texts = [*(replace_random_words(rng, base, 2) for _ in range(1000)), base]
    monkeypatch.setattr(JaccardJoin, "_all_tiles", None)
    clusters = JaccardJoin().classes(make_documents_df(spark, texts))
    assert set(collect_tuples(clusters.select("component_id"))) == {(0,)}


def test_drop_duplicates_keeps_one_row_with_lowest_id_per_cluster(spark):
    rng = random.Random(4)
    base = random_text(rng, 200)
    texts = [
        replace_random_words(rng, base, 1),
        base,
        base,
        base,
        None,
        "",
        random_text(rng, 50),
    ]
    docs = make_documents_df(spark, texts, ids=[9, 4, 4, 7, 1, 2, 3])
    deduplicated = JaccardJoin().drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[0] for row in collect_tuples(deduplicated)) == [1, 2, 3, 4]


def test_near_duplicate_query_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    expected = [row[:3] for row in expected_clusters(ids, texts)]
    assert_same_rows(
        collect_tuples(queries.near_duplicate_classes(spark, sample_dir)), expected
    )
