"""End-to-end tests for the corpus pipeline and for behaviour shared by all operators."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from trendlake.llm import inputs, queries
from trendlake.scratch import materialize

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can recompute the surrogates")

PER_DOCUMENT_QUERIES = [
    queries.repeated_passages,
    queries.license_scan,
    queries.pii_surrogates,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.source_mix,
    queries.language_model_scores,
]


def write_corpus(data_dir, docs, toxic_ids=(), benchmark_texts=()):
    spark = docs.sparkSession
    labels = docs.select(
        "doc_id", docs["doc_id"].isin(list(toxic_ids)).cast("int").alias("toxic")
    )
    benchmark = make_documents_df(spark, list(benchmark_texts)).selectExpr(
        "doc_id AS item_id", "text"
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a corpus directory and its document IDs by test case. Insults and emails are synthetic."""
    rng = random.Random(8)
    benchmark_text = random_text(rng, 30)
    clean_texts = [random_text(rng, 120) for _ in range(200)]
    texts_by_case = {
        "clean": [
            *clean_texts,
            *EDGE_CASE_TEXTS[:5],
            *EDGE_CASE_TEXTS[6:],
            random_text(rng, 100_000),
        ],
        "toxicity": [
            f"{random_text(rng, 40)} grumph {random_text(rng, 9)} grumphs"
            for _ in range(40)
        ],
        "near_duplicates": [
            *clean_texts[:5] * 3,
            *(replace_random_words(rng, text, 1) for text in clean_texts[:10]),
        ],
        "decontamination": [
            f"{random_text(rng, 80)} {benchmark_text}" for _ in range(5)
        ],
        "pii": [f"{random_text(rng, 60)} someone{i}@example.org" for i in range(5)],
    }
    id_sequence = iter(range(1000))
    ids_by_case = {
        name: {next(id_sequence) for _ in texts}
        for name, texts in texts_by_case.items()
    }
    texts = [text for texts in texts_by_case.values() for text in texts]
    sources = rng.choices(["a", "b", None], k=len(texts) + 1)
    docs = make_documents_df(
        spark, [*texts, "no id"], [*range(len(texts)), None], sources
    )
    docs = with_conflicting_columns(docs.union(docs.where("doc_id = 50")))
    ids_by_case["near_duplicates"].add(50)
    return (
        write_corpus(
            tmp_path_factory.mktemp("planted"),
            docs,
            ids_by_case["toxicity"],
            [benchmark_text],
        ),
        ids_by_case,
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("empty-corpus"), make_documents_df(spark, [])
    )


def test_each_stage_affects_only_its_target_documents(spark, planted):
    data_dir, ids_by_case = planted
    docs = inputs.read_documents(spark, data_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        removed, added = (
            collect_dicts(a.exceptAll(b)) for a, b in ((docs, result), (result, docs))
        )
        assert {row["doc_id"] for row in removed} - {None} == ids_by_case[name]
        assert {row["doc_id"] for row in added} == (
            ids_by_case[name] if name == "pii" else set()
        )
        assert not any("someone" in row["text"] for row in added)
        docs = result

    mixed_rows = collect_dicts(corpus_pipeline.mix_sources(spark, docs, data_dir))
    passthrough_columns = set(CONFLICTING_COLUMN_NAMES) - {"copy_number"}
    assert all(row[name] == name for row in mixed_rows for name in passthrough_columns)
    assert {row["copy_number"] for row in mixed_rows} == {1, 2, 3}


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_edge_case_rows_and_conflicting_columns_do_not_drop_documents(
    spark, planted, query
):
    data_dir, ids_by_case = planted
    rows = collect_dicts(query(spark, data_dir))
    assert {row["doc_id"] for row in rows} == set().union(*ids_by_case.values())


@pytest.mark.parametrize(
    "query",
    [*PER_DOCUMENT_QUERIES, queries.token_length_histogram, corpus_pipeline.run],
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
