"""Counts keyed by 64-bit hash, stored in sorted arrays that workers memory-map.

Each shard of the key range is one Arrow file. A slot directory locates the few keys that share
their high bits, so only the low bits are stored. Records are dictionary-encoded because most
keys share a few distinct values. Each n-gram takes about six bytes in total.
"""

import functools
import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trendlake.llm.exchange import assign_shards
from trendlake.llm.kernels.arrays import (
    combine_hashes,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
)
from trendlake.sources import storage

# A quarter of Linux's default per-process limit on memory maps.
MAX_MAPPED_FILES = 1 << 14

_KEYS_PER_SLOT = 6


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table with ``width`` integers per record, stored as ``shards`` files in ``folder``.

    With 32 ``stored_bits``, the false positive rate for missing keys is about 1 in 700 million.
    """

    folder: str
    shards: int
    width: int
    stored_bits: int = 32

    def write_shard(self, shard_id: int, keys: np.ndarray, records: np.ndarray) -> None:
        """Write a shard atomically, so task retries are safe. ``keys`` must be sorted ascending."""
        num_slots = len(keys) // _KEYS_PER_SLOT + 1
        record_hashes = functools.reduce(combine_hashes, records.T.astype(np.uint64))
        _, first_indices, codes = np.unique(
            record_hashes, return_index=True, return_inverse=True
        )
        slot_sizes = np.bincount(self._slots(keys, num_slots), minlength=num_slots)
        arrays = {
            "directory": counts_to_offsets(slot_sizes).astype(np.uint32),
            "keys": keys.astype(f"uint{self.stored_bits}"),
            "codes": codes.astype(np.min_scalar_type(len(first_indices))),
            "records": records[first_indices].ravel(),
        }
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in arrays.values()
        ]
        batch = pa.record_batch(columns, names=list(arrays))
        buffer = io.BytesIO()
        with pa.ipc.new_file(buffer, batch.schema) as writer:
            writer.write_batch(batch)
        buffer.seek(0)
        storage.write_file_atomically(self._uri(shard_id), buffer, drafts=self.folder)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the records as a ``(width, len(keys))`` array, with zeros for missing keys."""
        keys, inverse = np.unique(keys, return_inverse=True)
        result = np.zeros((self.width, len(keys)))
        shard_ids = assign_shards(keys, self.shards)
        for start, count in zip(*find_runs(shard_ids)):
            directory, stored_keys, codes, records = _open_shard(
                self._uri(shard_ids[start])
            )
            query_keys = keys[start : start + count]
            slots = self._slots(query_keys, len(directory) - 1)
            slot_starts = directory[slots].astype(np.int64)
            slot_sizes = directory[slots + 1] - slot_starts
            positions = concat_ranges(slot_starts, slot_sizes)
            hits = np.flatnonzero(
                stored_keys[positions]
                == query_keys.astype(stored_keys.dtype).repeat(slot_sizes)
            )
            matched_records = records.reshape(-1, self.width)[codes[positions[hits]]]
            result[:, start + counts_to_segment_ids(slot_sizes)[hits]] = (
                matched_records.T
            )
        return result.take(inverse, axis=1)

    def _slots(self, keys: np.ndarray, num_slots: int) -> np.ndarray:
        """Map each key to one of ``num_slots`` slots by its position in its shard's key range."""
        return assign_shards(
            (keys >> 32) * np.uint64(self.shards) << 32, num_slots
        ).astype(np.int64)

    def _uri(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id}.arrow"


def _open_shard(uri: str) -> list[np.ndarray]:
    """Memory-map a shard on a mounted filesystem, or read it from remote storage on every call."""
    if uri.startswith("file:"):
        return _memory_map_shard(uri)
    with storage.open_file(uri) as source:
        return _read_arrays(pa.py_buffer(source.read()))


@functools.lru_cache(maxsize=MAX_MAPPED_FILES)
def _memory_map_shard(uri: str) -> list[np.ndarray]:
    with pa.memory_map(storage.get_filesystem_and_path(uri)[1]) as mapped_file:
        return _read_arrays(mapped_file)


def _read_arrays(source: pa.NativeFile | pa.Buffer) -> list[np.ndarray]:
    return [
        column.values.to_numpy()
        for column in pa.ipc.open_file(source).get_batch(0).columns
    ]
