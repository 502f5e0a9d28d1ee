"""Test the q-gram filter against brute-force edit distances for every passage and document."""

import random

import numpy as np
import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples, read_table_rows
from trendlake.llm import queries
from trendlake.llm.decontamination import (
    LeakRule,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).selectExpr("doc_id AS item_id", "text")


def normalised_code_points(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")
    return np.array([ord(char.lower()[0]) for char in " ".join(words)], np.uint32)


def min_edit_distances(passages, text):
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(offsets)), int)
    for chars in passages.T:
        costs[:, 1:] = np.minimum(
            costs[:, 1:] + 1, costs[:, :-1] + (text != chars[:, None])
        )
        costs[:, 0] += 1
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return costs.min(axis=1)


def expected_leaks(texts, items, rule):
    for item_id, item in enumerate(map(normalised_code_points, items)):
        if len(item) < rule.min_chars:
            continue
        passage_len = min(len(item), rule.passage_chars)
        passages = np.array(
            [item[i : i + passage_len] for i in range(len(item) - passage_len + 1)]
        )
        for doc_id, text in enumerate(map(normalised_code_points, texts)):
            distances = min_edit_distances(passages, text).tolist()
            if matches := [
                dist
                for dist in distances
                if 100 * dist <= passage_len * rule.edit_percent
            ]:
                yield doc_id, item_id, len(passages), len(matches), min(matches)


def add_typos(rng, text, rate):
    """Apply random character deletions, substitutions and insertions at the given rate."""
    variants = ((char, "", "q", f"{char}q") for char in text)
    return "".join(
        rng.choices(options, (3 - 3 * rate, rate, rate, rate))[0]
        for options in variants
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(40, 12, 20), LeakRule(edit_percent=0)]
)
def test_leaks_match_brute_force(spark, rule):
    rng = random.Random(rule.edit_percent)
    items = [random_text(rng, n_words) for n_words in (3, 7, 12, 18, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        items[4].upper().replace(" ", ",\n"),
        items[4][:130],
    ]
    for _ in range(60):
        leak = add_typos(rng, rng.choice(items), rng.uniform(0, 0.2))
        texts.append(
            f"{random_text(rng, rng.randrange(9))} {leak} {random_text(rng, rng.randrange(9))}"
        )
    items += [None, "", "?!", "a" * 120, items[2]]
    docs = make_documents_df(spark, texts)
    benchmark = make_benchmark_df(spark, items)
    expected = list(expected_leaks(texts, items, rule))
    assert_same_rows(
        collect_tuples(find_leaks(docs, benchmark, rule, index_bytes=400)), expected
    )
    clean_docs = collect_by_doc_id(
        drop_contaminated(docs, benchmark, rule, index_bytes=400)
    )
    assert clean_docs.keys() == set(range(len(texts))) - {leak[0] for leak in expected}


@pytest.mark.parametrize("typos", [0, 10, 11])
def test_edit_threshold_applies_to_excerpts_at_every_offset(spark, typos):
    # Synthetic item and typos. Spaces are removed so normalization cannot shorten an excerpt.
    item = random_text(random.Random(2), 80).replace(" ", "")[:233]
    excerpts = [list(item[i : i + 100]) for i in range(134)]
    for excerpt in excerpts:
        excerpt[4 : 4 + 9 * typos : 9] = "q" * typos
    texts = ["".join(excerpt) for excerpt in excerpts]
    docs = make_documents_df(spark, texts)
    benchmark = make_benchmark_df(spark, [item])
    assert drop_contaminated(docs, benchmark).count() == (
        len(texts) if typos > 10 else 0
    )
    expected = list(expected_leaks(texts, [item], LeakRule()))
    assert sorted(collect_tuples(find_leaks(docs, benchmark))) == sorted(expected)


def test_detects_leaks_in_long_documents_but_not_across_documents(spark):
    rng = random.Random(1)
    item = random_text(rng, 14)
    filler = random_text(rng, 60_000)
    texts = [
        item[:45],
        item[45:],
        *(filler[:i] + item + filler[i:] for i in (131_030, 300_000)),
    ]
    texts.append("a" * 300_000)
    docs = make_documents_df(spark, texts).orderBy("doc_id").coalesce(1)
    result = flag_contamination(docs, make_benchmark_df(spark, [item, "a" * 40]))
    assert dict(collect_tuples(result["doc_id", "item_ids"])) == {
        0: [],
        1: [],
        2: [0],
        3: [0],
        4: [1],
    }


def test_indexes_are_built_only_on_executors(spark, monkeypatch):
    # Workers import the module separately, so this disables index construction only on the driver.
    monkeypatch.delattr("trendlake.llm.kernels.qgram_filter.PassageIndex.__init__")
    rng = random.Random(3)
    items = [random_text(rng, 30) for _ in range(6)]
    result = flag_contamination(
        make_documents_df(spark, items),
        make_benchmark_df(spark, items),
        index_bytes=400,
    )
    assert dict(collect_tuples(result["doc_id", "item_ids"])) == {
        i: [i] for i in range(6)
    }


@pytest.mark.parametrize("items", [[], [None, "too short"]])
def test_benchmark_without_passages_keeps_all_documents(spark, items):
    docs = make_documents_df(spark, ["too short"] * 2, [1, 1])
    benchmark = make_benchmark_df(spark, items)
    assert collect_tuples(flag_contamination(docs, benchmark)) == [(1, False, [])] * 2
    assert drop_contaminated(docs, benchmark).count() == 2


def test_contamination_query_on_sample_data(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark")
    actual = collect_by_doc_id(queries.benchmark_contamination(spark, sample_dir))
    extra_flagged = 0
    for row in read_table_rows(sample_dir, "documents"):
        exact_match_ids = {
            item["item_id"] for item in items if item["text"] in row["text"]
        }
        assert exact_match_ids <= set(actual[row["doc_id"]]["item_ids"])
        extra_flagged += actual[row["doc_id"]]["contaminated"] and not exact_match_ids
    assert extra_flagged <= 2
