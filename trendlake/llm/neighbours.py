"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Rows are hash-partitioned by id, so shards stay balanced even with clustered or duplicate vectors.
Each task searches one tree for one block of queries, and the results are merged into a global top k.

Input tables have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or
if its vector is null, all zero, or has a null or non-finite component. Vectors are compared only
with those of the same dimension.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from trendlake.llm.kernels.vantage_tree import VantagePointTree
from trendlake.operators.ranking import top_per_group
from trendlake.scratch import materialize
from trendlake.shipping import ship_package

RELAXATION = 2.0

_INDEX_SCHEMA = "shard int, dimensions int, ids array<long>, vectors array<double>, radii array<double>"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(embeddings: DataFrame, values_per_shard: int = 1 << 20) -> DataFrame:
    """Build and materialize a reusable index with one tree per row.

    Every valid row is indexed. A shard holds about ``values_per_shard`` vector components.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    valid_vectors = _filter_valid_vectors(embeddings)
    num_shards = max(
        _compute_partition_count(valid_vectors, values_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).repartitionById(num_shards, "shard")
    return materialize(
        sharded.groupBy("shard", "dimensions").applyInArrow(_build_tree, _INDEX_SCHEMA),
        "trees",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = RELAXATION,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours (all if there are fewer), excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``.
    Ties are broken by ascending id, and duplicate rows are removed. With a ``relaxation`` of 1 the
    search is exact. Larger values prune more, and each distance is within that factor of the true
    distance at the same rank. A query block holds about ``block_values`` vector components.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1.")
    ship_package(index.sparkSession)
    query_df = _filter_valid_vectors(queries)
    num_blocks = _compute_partition_count(query_df, block_values)
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    trees = index.withColumn("block", _explode_partition_ids(num_blocks))
    query_df = query_df.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
        "shard", _explode_partition_ids(num_shards)
    )
    group_keys = ["shard", "block", "dimensions"]
    search = functools.partial(_search_tree, k, relaxation)
    cogrouped = trees.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    top_k = top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) dimensions"
    )
    return typed.where("""vec_id IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
        AND exists(embedding, x -> x <> 0)""")


def _compute_partition_count(rows: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (rows.agg(F.sum("dimensions")).first()[0] or 1) / values_per_partition
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return expr(f"int(pmod(xxhash64(vec_id), {num_partitions}))")


def _explode_partition_ids(num_partitions: int) -> Column:
    return expr(f"explode(sequence(0, {num_partitions - 1}))")


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and double-precision vectors, with duplicate (id, vector) pairs removed."""
    ids = rows["vec_id"].to_numpy()
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(ids), -1)
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    distinct = np.unique(np.column_stack([ids, vectors.view(np.int64)]), axis=0)
    return distinct[:, 0], distinct[:, 1:].view(np.float64)


def _build_tree(rows: pa.Table) -> pa.Table:
    tree = VantagePointTree.build(*_deduplicate_vectors(rows))
    index_row = rows.select(["shard", "dimensions"]).slice(0, 1)
    for name, values in vars(tree).items():
        index_row = index_row.append_column(
            name, pa.ListArray.from_arrays([0, values.size], values.ravel())
        )
    return index_row


def _search_tree(
    k: int, relaxation: float, trees: pa.Table, queries: pa.Table
) -> pa.Table:
    if not trees.num_rows or not queries.num_rows:
        return _SEARCH_RESULT_SCHEMA.empty_table()
    ids, values, radii = (
        trees[name][0].values.to_numpy() for name in ("ids", "vectors", "radii")
    )
    tree = VantagePointTree(ids, values.reshape(len(ids), -1), radii)
    return pa.table(
        list(tree.search(*_deduplicate_vectors(queries), k, relaxation)),
        schema=_SEARCH_RESULT_SCHEMA,
    )
