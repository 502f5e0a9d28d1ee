"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

If ``A`` is the document-by-shingle matrix, ``A @ A.T`` holds all pairwise overlaps. Two documents
are *linked* if they meet the similarity threshold. Size bounds limit the blocks to compute:

- Prefix filtering: linked documents share one of their rarest shingles. All documents with such
  a shingle form a candidate group (*panel*) keyed by its smallest document, so every link lies
  within a panel.
- Each panel is partitioned into *stripes* of bounded size. A task multiplies the stripes of one
  *tile*, drops pairs below the minimum overlap for their sizes, and returns a spanning forest.

The first pass computes only a panel's diagonal tiles and those along the stripe containing its
most likely hub. Pairs within the panel's largest connected component can't change the result, so
the second pass compares only the remaining documents against all stripes. A large cluster of
near-duplicates therefore takes linear work, and pairs are never materialized. Shingles are
compared by their 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, row_number

from trendlake.llm.kernels.incidence import (
    IncidenceMatrix,
    least_linked,
    count_overlaps,
)
from trendlake.llm.shingles import build_shingle_table
from trendlake.llm.texts import BATCH_BYTES, drop_null_ids
from trendlake.operators.components import connected_components
from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.scratch import materialize

# When all pairs of stripes are compared, wider stripes replicate each document fewer times.
_WIDENING_FACTOR = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each shingle has ``words`` words. Text is split on ASCII whitespace, and A-Z is lowercased.
    A shorter text yields one shingle of all its words. Null or blank text has no shingles and
    never matches. A stripe initially holds about ``stripe_docs`` documents, and holds at most
    ``stripe_cells`` shingles.
    """

    words: int = 5
    percent: int = 80
    stripe_docs: int = 128
    stripe_cells: int = 1 << 19
    block_bytes: int = BATCH_BYTES

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Expected at least one word, and a percentage above 0.")

    def classes(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the minimum ID in the row's connected component. Rows with the same ID
        share a component. ``count_links`` adds ``n_links``, the number of other rows a document
        links to. This computes every tile, so it is quadratic in a group's distinct texts.
        """
        shingles = build_shingle_table(docs, self.words, self.percent, self.block_bytes)
        matrix = shingles.where("size(shared) > 0").drop("original_id")
        members = materialize(
            self._in_stripes(self._panels(matrix), self.stripe_docs), "panels"
        )
        parents = self._link(matrix, members).toDF("original_id", "parent")
        result = shingles.join(parents, "original_id", "left").withColumn(
            "component_id",
            expr("if(n_shingles = 0, doc_id, coalesce(parent, original_id))"),
        )
        if not count_links:
            return result.select("doc_id", "n_shingles", "component_id")
        with_counts = result.join(
            self._count_links(matrix, members), "original_id", "left"
        )
        n_links_expr = (
            "if(n_shingles = 0, 0, n_copies - 1 + coalesce(n_links, 0)) AS n_links"
        )
        return with_counts.selectExpr(
            "doc_id", "n_shingles", "component_id", n_links_expr
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ID in each connected component, with all its columns.

        Ties on ID are broken by ascending text, with nulls last.
        """
        duplicates = self.classes(docs).where("component_id <> doc_id")
        rows = drop_null_ids(docs).selectExpr("doc_id", "struct(*) AS doc")
        id_window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("doc.text"))
        canonical = rows.join(duplicates, "doc_id", "left_anti")
        return (
            canonical.withColumn("nth", row_number().over(id_window))
            .where("nth = 1")
            .select("doc.*")
        )

    def _panels(self, matrix: DataFrame) -> DataFrame:
        """Assign documents to panels, returning ``panel``, ``doc_id``, ``cells`` and ``slack``.

        Positional filtering: the overlap of two documents is bounded by the number of shingles
        either has from their first common shingle onward. ``slack`` is the margin between this
        bound and the overlap required to link to the panel's smallest document. ``rank`` stores
        the document size in its high 32 bits, and the minimum rank is the panel key.
        """
        prefix_length = (
            f"size(shared) + 1 - int(({self.percent} * n_shingles + 99) DIV 100)"
        )
        probes = matrix.selectExpr(
            "doc_id",
            "size(shared) AS cells",
            "shiftleft(n_shingles, 32) + shiftrightunsigned(xxhash64(doc_id), 32) AS rank",
            f"posexplode(slice(shared, 1, {prefix_length})) AS (place, shingle)",
        )
        ranks = probes.groupBy("shingle").agg(
            *aliased_exprs(panel="min(rank)", sharers="count(*)")
        )
        size_sum = "shiftright(rank, 32) + shiftright(panel, 32)"
        slack = (
            f"{100 + self.percent}L * (cells - place) - {self.percent} * ({size_sum})"
        )
        joined = null_safe_join(probes, ranks.where("sharers > 1"), ["shingle"]).where(
            f"{slack} >= 0"
        )
        return joined.groupBy("panel", "doc_id", "cells").agg(
            *aliased_exprs(slack=f"max({slack})")
        )

    def _in_stripes(self, members: DataFrame, docs_per_stripe: int) -> DataFrame:
        """Hash-partition each panel, adding ``stripes`` and ``stripe``. The hub gets stripe 0."""
        n_stripes = (
            f"greatest(count(*) / {docs_per_stripe}, sum(cells) / {self.stripe_cells})"
        )
        panels = members.groupBy("panel").agg(
            *aliased_exprs(
                stripes=f"int(ceil({n_stripes}))",
                hub="max(struct(slack, doc_id)).doc_id",
            )
        )
        stripe_expr = "if(doc_id = hub, 0, int(pmod(xxhash64(panel, doc_id), stripes)))"
        joined = null_safe_join(members.drop("stripes"), panels, ["panel"])
        return joined.withColumn("stripe", expr(stripe_expr)).drop("hub")

    def _link(self, matrix: DataFrame, members: DataFrame) -> DataFrame:
        """Map each linked document to its component's root (minimum ID), omitting the roots."""
        initial_tiles = members.selectExpr(
            "*",
            "explode(if(stripe = 0, sequence(0, stripes - 1), array(stripe))) AS down",
        ).select(
            "panel",
            "down",
            "doc_id",
            *aliased_exprs(
                across="0", node="doc_id", is_row="down = stripe", is_column="true"
            ),
        )
        parents = connected_components(self._forests(matrix, initial_tiles))

        wide_panels = members.where("stripes > 2").join(
            parents.toDF("doc_id", "parent"), "doc_id", "left"
        )
        wide_panels = wide_panels.withColumn("node", coalesce("parent", "doc_id")).drop(
            "parent"
        )
        sizes = wide_panels.groupBy("panel", "node").count()
        largest = sizes.groupBy("panel").agg(
            *aliased_exprs(largest="max(struct(count, node)).node")
        )
        remaining = (
            null_safe_join(wide_panels, largest, ["panel"])
            .where("node <> largest")
            .drop("largest")
        )
        remaining = materialize(remaining, "strays")
        if remaining.isEmpty():
            return parents
        new_edges = materialize(
            self._forests(matrix, self._all_tiles(remaining, wide_panels)), "bridges"
        )
        return (
            parents
            if new_edges.isEmpty()
            else connected_components(parents.union(new_edges))
        )

    def _all_tiles(self, subset: DataFrame, members: DataFrame) -> DataFrame:
        """Return tile assignments pairing each document in ``subset`` with its whole panel."""
        rows, columns = (
            materialize(
                self._in_stripes(side, _WIDENING_FACTOR * self.stripe_docs), "stripes"
            )
            for side in (subset, members)
        )

        def replicate(
            side: DataFrame, other: DataFrame, axis: str, other_axis: str
        ) -> DataFrame:
            stripe_counts = other.selectExpr("panel", "stripes AS others").distinct()
            return null_safe_join(side, stripe_counts, ["panel"]).selectExpr(
                "*",
                f"stripe AS {axis}",
                f"explode(sequence(0, others - 1)) AS {other_axis}",
            )

        left = replicate(rows, columns, "down", "across")
        right = replicate(columns, rows, "across", "down")
        tile_cols = ["panel", "down", "across", "doc_id", "node"]
        return left.selectExpr(
            *tile_cols, "true AS is_row", "false AS is_column"
        ).union(right.selectExpr(*tile_cols, "false", "true"))

    def _forests(self, matrix: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return a spanning forest per tile, as edges from each node to its component's minimum."""

        def build_forest(tile: pa.Table) -> pa.Table:
            rows = tile.filter(tile["is_row"])
            columns = tile.filter(tile["is_column"])
            nodes = np.unique(tile["node"].to_numpy())
            row_idx, col_idx = self._linked(rows, columns).nonzero()
            src = nodes.searchsorted(rows["node"].to_numpy())[row_idx]
            dst = nodes.searchsorted(columns["node"].to_numpy())[col_idx]
            parents = nodes[least_linked(len(nodes), src, dst)]
            return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)

        tiles = assignments.join(matrix, "doc_id").groupBy("panel", "down", "across")
        return tiles.applyInArrow(build_forest, "node long, parent long")

    def _count_links(self, matrix: DataFrame, members: DataFrame) -> DataFrame:
        """Count the rows linked to each ``original_id``, excluding exact duplicates."""

        def count_tile_links(tile: pa.Table) -> pa.Table:
            rows = tile.filter(tile["is_row"])
            columns = tile.filter(tile["is_column"])
            ids = rows["doc_id"].to_numpy()
            # To avoid double counting, count each pair only in the first panel it shares.
            sides = [IncidenceMatrix.of(side["panels"]) for side in (rows, columns)]
            earlier_panels = [
                side.where(side.columns < tile["panel"][0].as_py()) for side in sides
            ]
            is_new = (count_overlaps(*earlier_panels) == 0) & (
                ids[:, None] != columns["doc_id"].to_numpy()
            )
            counts = (self._linked(rows, columns) & is_new) @ columns[
                "n_copies"
            ].to_numpy()
            return pa.table({"original_id": ids, "n_links": counts})

        members = members.withColumn("node", col("doc_id"))
        panels = members.groupBy("doc_id").agg(
            *aliased_exprs(panels="collect_set(panel)")
        )
        assignments = self._all_tiles(members, members).join(
            matrix.join(panels, "doc_id"), "doc_id"
        )
        tiles = assignments.groupBy("panel", "down", "across")
        counts = tiles.applyInArrow(count_tile_links, "original_id long, n_links long")
        return counts.groupBy("original_id").agg(*aliased_exprs(n_links="sum(n_links)"))

    def _linked(self, rows: pa.Table, columns: pa.Table) -> np.ndarray:
        """Return a boolean matrix of the pairs in a tile that meet the Jaccard threshold."""
        overlaps = count_overlaps(
            IncidenceMatrix.of(rows["shared"]), IncidenceMatrix.of(columns["shared"])
        )
        size_sums = (
            rows["n_shingles"].to_numpy()[:, None] + columns["n_shingles"].to_numpy()
        )
        return (100 + self.percent) * overlaps >= self.percent * size_sums
