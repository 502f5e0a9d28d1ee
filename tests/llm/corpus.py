"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "Two Words",
    "two\twords",
    "ÉCOLE école İstanbul     nul\x00byte 🙂🙂 漢字",
    "a" * 3000,
    "ab " * 1500,
    "!?" * 100,
]

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    """block shard size count score doc copies plan place kind rank weight written
    copy_number component_id lowered words text_hash label node""".split()
)

_SYLLABLES = "ba ko mi tu re sa lo vi né zu da pe ño ki ru".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words, varied enough that long n-grams do not repeat by chance."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1) + "x"
    return " ".join(words)


def make_documents_df(spark, texts, ids=None, sources=None, partitions=3):
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    table = pa.table(
        [list(ids), texts, [None] * len(texts), sources, lengths],
        schema=DOCUMENTS_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_dicts(df)}


def ascii_words(text):
    """Split text into byte tokens on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
