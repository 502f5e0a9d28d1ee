"""Mix sources to target weights by balanced sampling with the cube method.

A source with a sampling rate of 1.4 contributes each document once, plus a second copy with
probability 0.4. The cube method rounds these inclusion probabilities to 0 or 1 so that the
source's word and document counts both match their expected values, not merely on average.

The flight phase runs on chunks with a bounded number of documents, so a large source is spread
over many tasks. The few undecided documents from each chunk are pooled for another round, until a
source fits in one chunk and the landing phase runs. Only ids and sizes are shuffled.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from trendlake.llm.kernels import cube
from trendlake.llm.texts import WORD_PATTERN, drop_null_ids
from trendlake.operators.ranking import number_rows
from trendlake.operators.relational import null_safe_join, aliased_exprs, union_all
from trendlake.scratch import materialize
from trendlake.shipping import ship_package

DEFAULT_WEIGHTS = (5, 2, 1)

_LANDING_PHASE_UNITS = 12
# Missing a source's target size by this fraction costs as much as being off by one document.
_SIZE_TOLERANCE = 0.001


def build_mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame = DEFAULT_WEIGHTS,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    chunk_docs: int = 1024,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The mix targets ``share`` times the corpus word count, allocated by
    :func:`compute_source_targets`. The result has ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, the source's ``target``, ``copies`` and ``taken`` (sampled words). It is
    deterministic given the rows and ``seed``. Documents are sampled whole, so a source may miss
    its target by half its longest document. The error is much smaller if a chunk of
    ``chunk_docs`` has enough short documents to compensate.

    A null source is treated like any other. A null text has size 0, and a source with no words
    contributes nothing. Rows with duplicate ids within a source form one sampling unit: their
    sizes are summed and they are sampled together.
    """
    if chunk_docs < 4 * _LANDING_PHASE_UNITS:
        raise ValueError(f"chunk_docs must be at least {4 * _LANDING_PHASE_UNITS}.")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    doc_sizes = drop_null_ids(docs).select(
        col("doc_id").cast("long"), "source", word_count.alias("words")
    )
    units = materialize(
        doc_sizes.groupBy("doc_id", "source").agg(*aliased_exprs(size="sum(words)")),
        "sizes",
    )
    sources = units.groupBy("source").agg(
        *aliased_exprs(source_size="sum(size)", n_docs="count(*)")
    )
    targets = compute_source_targets(
        materialize(sources, "sources"), weights, share, max_repeats
    )
    with_rates = null_safe_join(units, targets, ["source"]).selectExpr(
        "*",
        f"least(coalesce(try_divide(target, source_size), 0), {max_repeats}) AS rate",
    )
    sampled = _draw_balanced_sample(
        with_rates.selectExpr("*", "rate - floor(rate) AS chance"),
        most_docs=targets.agg(F.max("n_docs")).first()[0] or 0,
        chunk_docs=chunk_docs,
        seed=seed,
    )
    with_copies = sampled.selectExpr("*", "int(floor(rate) + chance) AS copies")
    return with_copies.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Apply the plan from :func:`build_mixing_plan`, emitting each row once per planned copy.

    ``copy_number`` numbers a row's copies from 1, and replaces any input column of that name.
    """
    plan = (
        build_mixing_plan(docs, **options)
        .where("copies > 0")
        .select("doc_id", "source", "copies")
    )
    join_condition = expr("doc.doc_id = plan.doc_id AND doc.source <=> plan.source")
    # The plan grows with the corpus, so never broadcast it. A hash join avoids sorting the texts.
    joined = docs.alias("doc").join(
        plan.alias("plan").hint("shuffle_hash"), join_condition
    )
    copies = joined.selectExpr(
        "struct(doc.*) AS doc", "explode(sequence(1, plan.copies)) AS number"
    )
    doc_columns = [name for name in docs.columns if name.lower() != "copy_number"]
    return copies.select(
        *(col("doc")[name].alias(name) for name in doc_columns),
        col("number").alias("copy_number"),
    )


def compute_source_targets(
    sources: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float,
    max_repeats: int,
) -> DataFrame:
    """Add each source's ``target`` size to a DataFrame of ``source`` and ``source_size``.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get
    weight 0, or a sequence cycled over the sources in code point order, nulls last. Targets are
    capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.
    """
    weighted = _with_weights(sources, weights).selectExpr(
        *sources.columns, "weight", f"double({max_repeats} * source_size) AS most"
    )
    weighted = materialize(weighted, "weights")
    scale = 0.0
    while True:
        is_capped = col("most") <= col("weight") * scale
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        scale_df = weighted.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        )
        if (next_scale := scale_df.first()[0]) is None or next_scale <= scale:
            target = least("most", col("weight") * scale)
            return weighted.select(*sources.columns, target.alias("target"))
        scale = next_scale


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            *aliased_exprs(weight="double(sum(weight))")
        )
        return null_safe_join(sources, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight_array = lit([float(weight) for weight in weights])
    numbered = number_rows(sources, [], [asc_nulls_last("source")])
    weight_index = expr(f"int((place - 1) % {len(weights)})")
    return numbered.withColumn("weight", get(weight_array, weight_index))


def _draw_balanced_sample(
    units: DataFrame, most_docs: int, chunk_docs: int, seed: int
) -> DataFrame:
    """Resolve each ``chance`` to 0 or 1. ``n_docs`` bounds a source's undecided unit count."""
    ship_package(units.sparkSession)
    decided = []
    while True:
        chunked = units.withColumn("chunks", ceil(col("n_docs") / chunk_docs))
        chunk_id = pmod(xxhash64("doc_id", lit(len(decided))), col("chunks"))
        chunked = chunked.withColumn("chunk", chunk_id)
        sampled = _sample_chunks(chunked, seeds=(seed, len(decided)))
        if most_docs <= chunk_docs:
            return union_all([*decided, sampled])
        sampled = materialize(sampled, "flight")
        decided.append(sampled.where("chance IN (0, 1)"))
        units = sampled.where("chance NOT IN (0, 1)")
        units = units.withColumn("n_docs", col("chunks") * _LANDING_PHASE_UNITS)
        most_docs = math.ceil(most_docs / chunk_docs) * _LANDING_PHASE_UNITS


def _sample_chunks(chunked: DataFrame, seeds: tuple[int, int]) -> DataFrame:
    """Run the flight phase on every chunk, and the landing phase on single-chunk sources."""

    def sample_chunk(units: pa.Table) -> pa.Table:
        units = units.sort_by("doc_id")
        first_row = units.slice(0, 1).to_pylist()[0]
        rng = np.random.default_rng(
            [seed % (1 << 64) for seed in (*seeds, first_row["doc_id"])]
        )
        sizes = units["size"].to_numpy().astype(float)
        probs = cube.run_flight_phase(
            units["chance"].to_numpy(), sizes, _LANDING_PHASE_UNITS, rng
        )
        if first_row["chunks"] == 1:
            probs = cube.land(
                probs, sizes, 0.1 + _SIZE_TOLERANCE * first_row["target"], rng
            )
        return units.set_column(
            units.schema.get_field_index("chance"), "chance", [probs]
        )

    return chunked.groupBy("source", "chunk").applyInArrow(
        sample_chunk, chunked.schema.toNullable()
    )
