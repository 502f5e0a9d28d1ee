"""Tests for token counts against reference tokenizers, and the histogram against plain Python."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import assert_same_rows, collect_tuples, read_table_rows
from trendlake.llm import queries, token_lengths


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_token_lengths(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return map(
            len,
            sentencepiece.SentencePieceProcessor(tokenizer_path(name)).encode(texts),
        )
    tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path(name.replace(".tiktoken", ".json"))
    )
    tokenizer.encode_special_tokens = True
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def expected_histogram(lengths):
    for length in set(lengths):
        longer_lengths = [other for other in lengths if other > length]
        retained_tokens = sum(min(other, length) for other in lengths)
        stats = (
            len(longer_lengths),
            sum(longer_lengths),
            retained_tokens,
            1 - len(longer_lengths) / len(lengths),
        )
        yield length, lengths.count(length), *stats, len(lengths), sum(lengths)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizers(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b </s>",
        random_text(random.Random(1), 30_000),
    ]
    if name.endswith(".tiktoken"):
        texts.append("a" + " " * 1_200_000 + "b" + "\t" * 100_000)
    counts = token_lengths.token_counts(
        make_documents_df(spark, texts), tokenizer_path(name)
    )
    assert_same_rows(
        collect_tuples(counts), enumerate(expected_token_lengths(name, texts))
    )


def test_histogram_supports_quantiles_and_arbitrary_truncation_limits(spark):
    rng = random.Random(2)
    lengths = [
        0,
        0,
        255,
        256,
        256,
        70_000,
        *(int(rng.lognormvariate(5, 1.5)) for _ in range(394)),
    ]
    counts = spark.createDataFrame([(length,) for length in lengths], "n_tokens long")
    histogram = token_lengths.length_histogram(counts)
    assert_same_rows(collect_tuples(histogram), expected_histogram(lengths))

    quantiles = token_lengths.length_quantiles(histogram, [0, 0.5, 0.99, 1])
    sorted_lengths = sorted(lengths)
    assert dict(collect_tuples(quantiles)) == {
        0: 0,
        0.5: sorted_lengths[199],
        0.99: sorted_lengths[395],
        1: 70_000,
    }

    limits = [0, 256, 2047, 10**10]
    excess_by_limit = {
        limit: [length - limit for length in lengths if length > limit]
        for limit in limits
    }
    expected = [
        (limit, len(excess), sum(lengths) - sum(excess), sum(excess))
        for limit, excess in excess_by_limit.items()
    ]
    assert_same_rows(
        collect_tuples(token_lengths.truncation_report(histogram, limits)), expected
    )


def test_token_length_histogram_query_on_sample_data(spark, sample_dir):
    texts = [row["text"] for row in read_table_rows(sample_dir, "documents")]
    expected = expected_histogram(
        expected_token_lengths(token_lengths.DEFAULT_VOCABULARY, texts)
    )
    assert_same_rows(
        collect_tuples(queries.token_length_histogram(spark, sample_dir)), expected
    )
