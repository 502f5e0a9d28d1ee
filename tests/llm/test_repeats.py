"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    collect_dicts,
)
from tests.support import assert_same_rows, collect_tuples, read_table_rows
from trendlake.llm import queries
from trendlake.llm.kernels.suffix_array import build_suffix_arrays
from trendlake.llm.repeats import deduplicate_substrings


def expected_substring_dedup(ids, texts, width):
    texts = [(text or "").encode() for text in texts]
    min_id_by_window = {}
    for doc_id, text in sorted(zip(ids, texts), reverse=True):
        min_id_by_window.update(
            (text[offset : offset + width], doc_id)
            for offset in range(len(text) - width + 1)
        )
    for doc_id, text in zip(ids, texts):
        duplicate_mask = np.zeros(len(text) + 1, bool)
        for offset in range(len(text) - width + 1):
            if min_id_by_window[text[offset : offset + width]] < doc_id:
                duplicate_mask[offset : offset + width] = True
        boundaries = np.flatnonzero(np.diff(duplicate_mask, prepend=False)).tolist()
        spans = [
            {"start": start, "stop": stop}
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(text), spans, bytes(itertools.compress(text, ~duplicate_mask))


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=5
    )
)
def test_suffix_arrays_match_sorted_suffixes(segments):
    data, expected, start = b"".join(segments), [], 0
    for segment in segments:
        expected += [
            start + offset
            for offset in sorted(
                range(len(segment)), key=lambda offset: segment[offset:]
            )
        ]
        start += len(segment)
    lengths = np.array([len(segment) for segment in segments], np.int64)
    assert (
        build_suffix_arrays(np.frombuffer(data, np.uint8), lengths).tolist() == expected
    )


@pytest.mark.parametrize("width, block_bytes", [(50, 8000), (7, 1 << 20), (100, 1000)])
def test_substring_dedup_matches_brute_force(spark, width, block_bytes):
    rng = random.Random(width)
    base_text = random_text(rng, 150)
    shared_line = random_text(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        base_text[200:600],
        "a" * 60 + "b" + "a" * 55,
    ]
    texts += [replace_random_words(rng, base_text, 4) for _ in range(40)]
    texts += [
        f"{random_text(rng, 12)}\n{shared_line}\n{random_text(rng, 12)}"
        for _ in range(80)
    ]
    texts += ["".join(rng.choices("ab", weights=(9, 1), k=300)) for _ in range(20)]
    ids = rng.sample(range(-500, 500), len(texts) - 2) + [2**62, -(2**62)]
    result = deduplicate_substrings(
        make_documents_df(spark, texts, ids), width, block_bytes
    )
    assert_same_rows(
        collect_tuples(result), expected_substring_dedup(ids, texts, width)
    )


def test_match_requires_full_window_within_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=60))
    texts = [text[:30], text[30:], text, f"<{text[:49]}>", f"[{text[:50]}]"]
    deduplicated = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(
            deduplicate_substrings(make_documents_df(spark, texts))
        )
    }
    assert [deduplicated[doc_id].decode() for doc_id in range(5)] == [*texts[:4], "[]"]


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    text = random_text(random.Random(2), 40)
    ids = [1, 1, 1, 2, 2]
    texts = [text, text, text + " more", text, text]
    result = deduplicate_substrings(make_documents_df(spark, texts, ids))
    assert_same_rows(collect_tuples(result), expected_substring_dedup(ids, texts, 50))


def test_repeated_passages_query_on_sample_data_shuffles_texts_once(spark, sample_dir):
    ids, texts = zip(
        *(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in expected_substring_dedup(
            ids, texts, 50
        )
    ]
    result = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(map(tuple, result.collect()), expected)
    final_plan = (
        result._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    )
    assert final_plan.count("FileScan") == 1 and "hashpartitioning" not in final_plan
