"""Document representations for operators: two columns in Spark, flat byte arrays within a task."""

import functools
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, crc32

from trendlake.llm.kernels.arrays import (
    get_binary_buffers,
    counts_to_offsets,
    slices_by_weight,
    hash_spans,
)
from trendlake.operators.relational import aliased_exprs
from trendlake.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 << 20

_CODE_POINT_ENCODING = "utf-32-le"
_TEXT_BYTES_EXPRS = {"doc_id": "bigint(doc_id)", "text": "binary(coalesce(text, ''))"}


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 documents, where document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build a batch from an Arrow table of :func:`select_text_bytes` rows."""
        return cls(table["doc_id"].to_numpy(), *get_binary_buffers(table["text"]))

    def __len__(self) -> int:
        return len(self.ids)

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def batches(self, max_bytes: int) -> Iterator[Self]:
        """Yield batches of whole documents up to ``max_bytes``. Larger documents get their own."""
        for doc_slice in slices_by_weight(self.lengths, max_bytes):
            offsets = self.offsets[doc_slice.start : doc_slice.stop + 1]
            yield TextBatch(
                self.ids[doc_slice],
                self.data[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )

    def folded(self) -> Self:
        """Lowercase the texts and replace all but letters, marks and digits with spaces."""
        texts = [
            str(
                normalize_code_points(text.decode(errors="replace")),
                _CODE_POINT_ENCODING,
            ).encode()
            for text in self
        ]
        lengths = np.array([len(text) for text in texts], np.int64)
        return TextBatch(
            self.ids,
            np.frombuffer(b"".join(texts), np.uint8),
            counts_to_offsets(lengths),
        )

    def spans_of(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and length of each run of masked bytes, and run counts per document."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
        return starts, lengths, np.diff(starts.searchsorted(self.offsets))

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash per ASCII-lowercased ``WORD_PATTERN`` match, and word counts per document."""
        data = self.data
        starts, lengths, counts = self.spans_of((data != 0x20) & (data - 0x09 > 4))
        lowercased = data | (data - ord("A") < 26).view(np.uint8) * np.uint8(0x20)
        return hash_spans(lowercased, starts, lengths), counts


def normalize_code_points(text: str) -> np.ndarray:
    """Return lowercased code points, replacing all but letters, marks and digits with spaces."""
    return _normalization_table().take(
        np.frombuffer(text.encode(_CODE_POINT_ENCODING), np.uint32)
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, which do not count as documents."""
    return docs.where("doc_id IS NOT NULL")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return a predicate for one of ``n_folds`` uniform folds, assigned by hashing ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id`` and its ``text`` as non-null binary."""
    return drop_null_ids(docs).select(*aliased_exprs(**_TEXT_BYTES_EXPRS))


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBatch], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole documents without a shuffle.

    ``func`` must return a dict of output columns keyed by name.
    """
    ship_package(docs.sparkSession)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in TextBatch.of(pa.table(batch)).batches(batch_bytes):
                yield pa.record_batch(func(texts))

    return select_text_bytes(docs).mapInArrow(map_partition, schema)


def filter_texts(
    docs: DataFrame,
    predicate: Callable[[TextBatch], np.ndarray],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the documents that satisfy ``predicate``, with all columns and without a shuffle."""
    ship_package(docs.sparkSession)

    @arrow_udf("boolean")
    def predicate_udf(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        batches = TextBatch.of(pa.table({"doc_id": doc_ids, "text": texts})).batches(
            batch_bytes
        )
        return pa.array(np.concatenate([np.empty(0, bool), *map(predicate, batches)]))

    return drop_null_ids(docs).where(predicate_udf(*aliased_exprs(**_TEXT_BYTES_EXPRS)))


@functools.cache
def _normalization_table() -> np.ndarray:
    chars = map(chr, range(sys.maxunicode + 1))
    normalized = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in chars
    )
    return np.fromiter(map(ord, normalized), np.uint32)
