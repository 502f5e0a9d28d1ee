"""Read and write individual Parquet files on the executors, for file-level processing."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq

from trendlake.sources import storage

_BATCH_ROWS = 4096


def write_batches(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> None:
    """Write the columns in ``schema`` to a Parquet file, keeping one batch in memory at a time."""
    filesystem, path = storage.get_filesystem_and_path(uri)
    with pq.ParquetWriter(path, schema, filesystem, store_schema=False) as writer:
        for batch in batches:
            writer.write_batch(batch.select(schema.names))


def read_batches(
    uri: str, schema: pa.Schema, **constants: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches cast to ``schema``, with ``constants`` as literals and missing columns null."""
    with storage.open_file(uri) as source:
        parquet_file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
        for batch in parquet_file.iter_batches(_BATCH_ROWS, use_threads=False):
            arrays = dict(zip(map(str.lower, batch.schema.names), batch.columns))
            arrays |= {
                name: pa.repeat(value, len(batch)) for name, value in constants.items()
            }
            nulls = pa.nulls(len(batch))
            columns = [
                arrays.get(field.name, nulls).cast(field.type) for field in schema
            ]
            yield pa.record_batch(columns, schema=schema)


def verify_file(uri: str) -> None:
    """Raise if the file can't be fully decoded or any of its page checksums don't match."""
    with storage.open_file(uri) as source:
        pq.ParquetFile(source, page_checksum_verification=True).scan_contents()
