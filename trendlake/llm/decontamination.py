"""Detect benchmark contamination in documents by exact or approximate matching.

Texts are lowercased before comparison, and each run of characters other than letters, marks and
digits collapses to one space. Passages are sliding windows over an item, so partial leaks are
detected too. Tasks write q-gram indexes of the items to a shared folder, and the corpus is
searched without a shuffle.
"""

import functools
import io
import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from trendlake.llm.kernels.arrays import dense_rank, counts_to_offsets
from trendlake.llm.kernels.qgram_filter import PassageIndex
from trendlake.llm.texts import (
    TextBatch,
    normalize_code_points,
    drop_null_ids,
    filter_texts,
    map_texts,
    select_text_bytes,
)
from trendlake.operators.relational import aliased_exprs, union_all
from trendlake.scratch import intermediate_folder, materialize
from trendlake.shipping import ship_package
from trendlake.sources import storage

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, n_passages long, n_found long, fewest_edits long"
)
_BATCH_BYTES = 1 << 20
_SPACE = ord(" ")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for a leak: a passage match with edit distance up to ``edit_percent`` of its length.

    A passage is any window of ``passage_chars`` characters; a shorter item is a single passage.
    Items shorter than ``min_chars`` are ignored because they could match by chance.
    """

    passage_chars: int = 100
    min_chars: int = 30
    edit_percent: int = 10

    def __post_init__(self):
        if not (
            2 <= self.min_chars <= self.passage_chars and 0 <= self.edit_percent <= 50
        ):
            raise ValueError(
                "Expected 2 <= min_chars <= passage_chars and up to 50% of edits."
            )

    def passages(self, item: np.ndarray) -> np.ndarray:
        """Return a sliding-window view of the item with one row per passage."""
        if len(item) < self.min_chars:
            return np.empty((0, len(item)), item.dtype)
        return sliding_window_view(item, min(len(item), self.passage_chars))

    def edit_budget(self, passage: np.ndarray) -> int:
        return len(passage) * self.edit_percent // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per input row and matching ``benchmark`` item (``item_id``, ``text``).

    ``n_found`` of the item's ``n_passages`` occur in the document, and ``fewest_edits`` is their
    minimum edit distance. Null and empty texts never match, items with a null id are ignored,
    and texts that share an ``item_id`` count as one item.

    Each task indexes about ``index_bytes`` of the benchmark under ``spark.checkpoint.dir``.
    Each additional index partition costs one more scan of the corpus.
    """
    leak_dfs = [docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for finder_uri in _build_finders(benchmark, rule, index_bytes):
        leak_dfs.append(
            map_texts(
                docs,
                functools.partial(_find_batch_leaks, finder_uri),
                _LEAKS_SCHEMA,
                _BATCH_BYTES,
            )
        )
    return union_all(leak_dfs)


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each input row's ``doc_id`` with that id's ``contaminated`` flag and ``item_ids``."""
    leaks_df = find_leaks(docs, benchmark, **options)
    matches_df = leaks_df.groupBy("doc_id").agg(
        *aliased_exprs(items="sort_array(collect_set(item_id))")
    )
    joined_df = drop_null_ids(docs).select("doc_id").join(matches_df, "doc_id", "left")
    return joined_df.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a match, preserving all columns."""
    clean_df = drop_null_ids(docs)
    for part, finder_uri in enumerate(_build_finders(benchmark, rule, index_bytes)):
        # Materialise between index partitions so a task doesn't hold all indexes in memory at once.
        clean_df = materialize(clean_df, "decontaminated") if part else clean_df
        clean_df = filter_texts(
            clean_df, functools.partial(_is_clean, finder_uri), _BATCH_BYTES
        )
    return clean_df


def _build_finders(benchmark: DataFrame, rule: LeakRule, index_bytes: int) -> list[str]:
    """Build and pickle a finder per benchmark partition with passages, and return their URIs."""
    items_df = select_text_bytes(benchmark.selectExpr("item_id AS doc_id", "text"))
    num_parts = math.ceil(
        (items_df.agg(F.sum(length("text"))).first()[0] or 0) / index_bytes
    )
    if not num_parts:
        return []
    ship_package(benchmark.sparkSession)
    folder = intermediate_folder(benchmark.sparkSession, "leak-index")
    storage.make_folder(folder)

    def write_finder(key: tuple, table: pa.Table) -> pa.Table:
        finder = _LeakFinder(
            TextBatch.of(table.group_by(["doc_id", "text"]).aggregate([])), rule
        )
        uri = f"{folder}/part-{key[0].as_py()}.pickle"
        if finder.index:
            storage.write_file_atomically(
                uri, io.BytesIO(pickle.dumps(finder)), drafts=folder
            )
        return pa.table({"uri": pa.array([uri] if finder.index else [], pa.string())})

    bucketed_df = items_df.selectExpr(
        "*", f"int(pmod(xxhash64(doc_id), {num_parts})) AS part"
    )
    uris_df = (
        bucketed_df.repartitionById(num_parts, "part")
        .groupBy("part")
        .applyInArrow(write_finder, "uri string")
    )
    return sorted(row.uri for row in uris_df.collect())


class _LeakFinder:
    """A passage index over a batch of benchmark items that maps matches back to item ids."""

    def __init__(self, items: TextBatch, rule: LeakRule):
        chars, starts = _normalise_texts(items, gap=1)
        texts = [_strip_padding(item) for item in np.split(chars, starts)[1:]]
        item_passages = [rule.passages(text) for text in texts]
        counts = np.array([len(passages) for passages in item_passages], int)
        valid_indices = np.flatnonzero(counts)
        self.item_ids = items.ids[valid_indices]
        group_ids = dense_rank(self.item_ids)
        self.item_sizes = np.bincount(group_ids, counts[valid_indices]).astype(
            np.int64
        )[group_ids]
        lengths = np.array([len(item_passages[i][0]) for i in valid_indices])
        max_edits = np.array(
            [rule.edit_budget(item_passages[i][0]) for i in valid_indices]
        )
        texts = [texts[i] for i in valid_indices]
        self.index = PassageIndex(texts, lengths, max_edits) if texts else None

    def matches(self, texts: TextBatch) -> np.ndarray:
        """Return the passage indices, text indices and edit distances of all matches."""
        # The gap exceeds the maximum edit distance, so no alignment can span two documents.
        chars, starts = _normalise_texts(texts, gap=self.index.most_edits + 1)
        match_batches = [np.empty((0, 3), np.int64)]
        for matches in self.index.matches(chars):
            matches[:, 1] = starts.searchsorted(matches[:, 1], "right") - 1
            match_batches.append(np.unique(matches, axis=0))
        return np.concatenate(match_batches).T

    def leaks(self, texts: TextBatch) -> dict:
        passage_idx, row_idx, edits = self.matches(texts)
        item_idx = self.index.owners[passage_idx]
        keys = {
            "row": row_idx,
            "item_id": self.item_ids[item_idx],
            "size": self.item_sizes[item_idx],
        }
        grouped = pa.table({**keys, "passage": passage_idx, "edits": edits}).group_by(
            list(keys), False
        )
        leaks = grouped.aggregate([("passage", "count_distinct"), ("edits", "min")])
        return {
            "doc_id": texts.ids[leaks["row"].to_numpy()],
            "item_id": leaks["item_id"].to_numpy(),
            "n_passages": leaks["size"].to_numpy(),
            "n_found": leaks["passage_count_distinct"].to_numpy(),
            "fewest_edits": leaks["edits_min"].to_numpy(),
        }


@functools.lru_cache(maxsize=1)
def _load_finder(uri: str) -> _LeakFinder:
    with storage.open_file(uri) as source:
        return pickle.load(source)


def _find_batch_leaks(finder: str, texts: TextBatch) -> dict:
    return _load_finder(finder).leaks(texts)


def _is_clean(finder: str, texts: TextBatch) -> np.ndarray:
    return (
        np.bincount(_load_finder(finder).matches(texts)[1], minlength=len(texts)) == 0
    )


def _normalise_texts(texts: TextBatch, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points, with ``gap`` zeros after each text, and the start offsets."""
    decoded = [text.decode(errors="replace") + " " * gap for text in texts]
    chars = normalize_code_points("".join(decoded))
    ends = counts_to_offsets(np.array([len(text) for text in decoded], int))[1:]
    chars[ends[:, None] - 1 - np.arange(gap)] = 0
    is_extra_space = chars == _SPACE
    is_extra_space[1:] &= chars[:-1] <= _SPACE
    chars = chars[~is_extra_space]
    ends = np.flatnonzero(chars == 0)[gap - 1 :: gap] + 1
    return chars, np.append(0, ends)[:-1]


def _strip_padding(chars: np.ndarray) -> np.ndarray:
    """Strip the trailing space and zero padding from a text produced by :func:`_normalise_texts`."""
    return chars[: np.flatnonzero(chars > _SPACE).max(initial=-1) + 1]
