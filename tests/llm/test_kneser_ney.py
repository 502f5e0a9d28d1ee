"""Test the Kneser-Ney n-gram model against a pure-Python version of the textbook formulas."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_doc_id,
    make_documents_df,
)
from tests.support import read_table_rows
from trendlake.llm import queries
from trendlake.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey


def tokenize_with_boundaries(text):
    return ("start", *ascii_words(text), "end")


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.raw = Counter(
            tokens[i : i + n]
            for tokens in map(tokenize_with_boundaries, texts)
            for n in range(1, order + 1)
            for i in range(len(tokens) - n + 1)
        )
        del self.raw[("start",)]
        self.words = {
            ngram[0]: count for ngram, count in self.raw.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values())
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in self.raw.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.cuts = {
            n: self.discounts(counts_of_counts[n]) for n in range(1, order + 1)
        }
        self.sums = {
            context: (
                sum(counts.values()),
                sum(self.cut(context, n) for n in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    @staticmethod
    def discounts(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return (0, *estimates)
        return (0, *FALLBACK_DISCOUNTS)

    def cut(self, context, count):
        return self.cuts[len(context) + 1][min(count, 3)]

    def chance(self, context, word):
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.words) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (context_total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count - self.cut(context, count) + discount_mass * lower_order_prob
        ) / context_total

    def figures(self, text):
        tokens = tokenize_with_boundaries(text)
        counts = [self.words.get(token, 0) for token in tokens[1:]]
        smoothed_total = self.total + 0.5 * (len(self.words) + 1)
        contexts = [
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        ]
        return {
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "train_tokens": self.total,
            "base_score": sum(
                math.log10((count + 0.5) / smoothed_total) for count in counts
            ),
            "score": sum(map(math.log10, map(self.chance, contexts, tokens[1:]))),
        }


def assert_scores(scores, reference, texts):
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = reference.figures(text)
        assert {name: scores[doc_id][name] for name in expected} == pytest.approx(
            expected
        )


def random_markov_text(rng, n_words):
    """Generate text from a first-order Markov chain."""
    states = [rng.randrange(60)]
    while len(states) < n_words:
        states.append((3 * states[-1] + int(rng.expovariate(0.5))) % 60)
    return " ".join(f"W{state}" for state in states)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *(random_markov_text(rng, rng.randint(1, 60)) for _ in range(80)),
    ]
    texts = [
        *train_texts,
        "never seen before",
        *(random_markov_text(rng, 30) for _ in range(10)),
    ]
    model = KneserNey.train(make_documents_df(spark, train_texts), order)
    reference = ReferenceModel(train_texts, order)
    for max_mapped_shards in (0, model.shards):
        scores = model.score(make_documents_df(spark, texts), max_mapped_shards)
        assert_scores(collect_by_doc_id(scores), reference, dict(enumerate(texts)))
    context = tokenize_with_boundaries(train_texts[-1])[: order - 1]
    total_prob = sum(
        reference.chance(context, word) for word in [*reference.words, "unknown"]
    )
    assert total_prob == pytest.approx(1)


def test_saved_model_has_lower_perplexity_on_unseen_text_than_shuffled_text(
    spark, tmp_path
):
    rng = random.Random(5)
    model_dir = str(tmp_path / "model")
    KneserNey.train(
        make_documents_df(spark, [random_markov_text(rng, 80) for _ in range(100)]),
        folder=model_dir,
    )
    words = random_markov_text(rng, 300).split()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    scores = collect_by_doc_id(
        KneserNey.load(spark, model_dir).score(make_documents_df(spark, texts))
    )
    assert scores[0]["perplexity"] < 8 < 60 < scores[1]["perplexity"]
    assert scores[0]["score"] > scores[0]["base_score"]
    with pytest.raises(ValueError, match="new"):
        KneserNey.train(make_documents_df(spark, texts), folder=model_dir)


def test_mounted_model_with_many_shards_scores_without_shuffle(spark, capsys):
    rng = random.Random(7)
    texts = [random_markov_text(rng, 20) for _ in range(12)]
    train_texts = texts[:8]
    model = KneserNey.train(
        make_documents_df(spark, train_texts), order=2, shard_bytes=1
    )
    assert model.shards > 550
    scores = model.score(make_documents_df(spark, texts).localCheckpoint())
    scores.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan
    assert_scores(
        collect_by_doc_id(scores),
        ReferenceModel(train_texts, 2),
        dict(enumerate(texts)),
    )


def test_multi_pass_shuffle_scores_each_document_once(spark):
    rng = random.Random(8)
    texts = [None, "", *(random_markov_text(rng, 20) for _ in range(20))]
    model = KneserNey.train(make_documents_df(spark, texts[:15]), order=2)
    scores = model.score(
        make_documents_df(spark, texts), most_mapped_shards=0, pass_bytes=1000
    )
    assert len({file.rpartition("/")[0] for file in scores.inputFiles()}) == 2
    assert scores.count() == len(texts)
    assert_scores(
        collect_by_doc_id(scores), ReferenceModel(texts[:15], 2), dict(enumerate(texts))
    )


def test_model_trained_on_empty_corpus(spark):
    scores = KneserNey.train(make_documents_df(spark, [])).score(
        make_documents_df(spark, EDGE_CASE_TEXTS)
    )
    assert_scores(
        collect_by_doc_id(scores),
        ReferenceModel([], 3),
        dict(enumerate(EDGE_CASE_TEXTS)),
    )


def test_language_model_query_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    scores = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    assert {doc_id: row["held_out"] for doc_id, row in scores.items()} == held_out
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    assert_scores(scores, ReferenceModel(train_texts, 3), texts)
