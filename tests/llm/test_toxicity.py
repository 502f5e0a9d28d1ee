"""Tests for the toxicity model's gradients and accuracy on unseen texts. Insults are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)
from tests.support import collect_tuples, read_table_rows
from trendlake.llm import queries
from trendlake.llm.kernels import gru
from trendlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def random_toxic_text(rng, suffixes):
    words = random_text(rng, rng.randint(5, 120)).split()
    for _ in range(3):
        insult = rng.choice(["grumph", "schnörz"]) + rng.choice(suffixes)
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scores = dict(
        collect_tuples(score_toxicity(make_documents_df(spark, texts), model))
    )
    return np.array([scores[doc_id] for doc_id in range(len(texts))])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [random_toxic_text(rng, ["", "er", "ish", "ling", "s"]) for _ in range(100)]
    texts += [
        random_text(rng, rng.randint(5, 120)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(len(texts))]
    labels += [(0, 0), (1, 1), (200, None), (None, 1), (10**9, 1)]
    return train_toxicity(
        make_documents_df(spark, texts), make_labels_df(spark, labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in gru.init_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = gru.ForwardPass(
        weights, inputs, mask, tape=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_model_generalizes_to_unseen_texts_and_inflections(spark, model):
    rng = random.Random(2)
    toxic_texts = [random_toxic_text(rng, ["ful", "oid"]).upper() for _ in range(50)]
    scores = score_texts(
        spark, model, toxic_texts + [random_text(rng, 150) for _ in range(200)]
    )
    assert np.mean(scores[:50] >= 0.5) >= 0.98 and np.mean(scores[50:] >= 0.5) <= 0.01


def test_detects_toxic_passage_at_any_position_in_long_text(spark, model):
    filler = random_text(random.Random(3), 40_000)
    passage = " grumpher schnörzling grumphs "
    texts = [filler * 2, passage + filler, filler + passage + filler, filler + passage]
    assert (score_texts(spark, model, texts) >= 0.5).tolist() == [
        False,
        True,
        True,
        True,
    ]


def test_edge_case_texts_are_scored_and_retained(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[:3].tolist() == [0, 0, 0] and ((scores >= 0) & (scores < 0.5)).all()
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "grumph grumpher"],
        ids=[7] * (len(EDGE_CASE_TEXTS) + 1),
    )
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_empty_or_single_class_labels_give_constant_predictions(
    spark, labels, is_toxic
):
    texts = ["some words", "other words"]
    model = train_toxicity(
        make_documents_df(spark, texts), make_labels_df(spark, labels)
    )
    assert (score_texts(spark, model, texts) >= 0.5).tolist() == [is_toxic] * 2


def test_toxicity_query_on_sample_data_is_accurate_on_held_out_labels(
    spark, sample_dir
):
    rows_by_id = collect_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    assert len(rows_by_id) == len(read_table_rows(sample_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)
    held_out_labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        predictions = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in held_out_labels
            if row["toxic"] == label
        ]
        assert np.mean(np.equal(predictions, label)) >= min_recall
