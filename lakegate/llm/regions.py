"""Recursive distributed similarity join, based on Silva et al., "Exploiting MapReduce-based Similarity Joins" (2012).

A region that fits in one task is joined locally (``metric_space``). For a larger one, pivots are selected. Members
that match a pivot are connected immediately, so a huge cluster of near-duplicates costs one pass. If other members
remain, the region is split using the first of three exact strategies that substantially reduces the candidate pairs:

1. **Cells.** Members are assigned to the Voronoi cell of their nearest pivot, and those in a triangle-inequality
   window are replicated to the neighbouring cell.
2. **Differences.** In a cluster no wider than a window, every member would be replicated to every cell. It is instead
   compared with an extra pivot, the consensus of the others. Two members then match either because both are so close
   to that pivot that the triangle inequality proves it, or because they differ from it in some of the same shingles.
3. **Block pairs.** Bounded blocks of the unconnected members are paired with every block of the region.

Cells and groups that share a difference become the regions of the next level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakegate.llm import metric_space
from lakegate.llm.arrays import to_list_array, run_start_mask, rebatch_by_key
from lakegate.llm.corpus import deterministic_salt
from lakegate.llm.metric_space import NUM_PIVOTS, MAX_SPLIT_RATIO, ShingleSets
from lakegate.llm.shingles import assign_overlapping_partitions
from lakegate.operators.skew import lookup_join
from lakegate.storage.workspace import materialize_as_work_table

MEMBER_COLUMNS = ("region", "node", "n_unique", "weight", "shingles")

# Up to this many blocks of unconnected members, block pairs replicate fewer rows than another level would.
_SMALL_REGION_BLOCKS = 4
_MEASURED_DDL = (
    "region long, node long, n_unique long, weight long, shingles binary, "
    "label long, cells array<long>, differences array<long>, need long"
)


def _hash_partition_id(num_partitions: Column, *seed: Column | str) -> Column:
    return pmod(xxhash64("node", *seed), num_partitions)


def _estimate_unresolved_pairs(size: Column, n_connected: Column) -> Column:
    return F.pow(size, 2) - F.pow(n_connected, 2)


def _build_block_pairs(planned: DataFrame) -> DataFrame:
    """Pair each block of non-core (``loose``) members with every block of its region, skipping core-core pairs."""
    n_loose, n_core, block, other = map(
        col, ("loose_blocks", "core_blocks", "block", "other")
    )
    blocks = planned.withColumn(
        "block",
        when(col("loose"), _hash_partition_id(n_loose)).otherwise(
            n_loose + _hash_partition_id(n_core)
        ),
    )
    other_block_ids = sequence(
        lit(0), when(col("loose"), n_loose + n_core).otherwise(n_loose) - 1
    )
    pair_id = xxhash64("region", least(block, other), greatest(block, other))
    return (
        blocks.withColumn("other", explode(other_block_ids))
        .withColumn("region", pair_id)
        .select(*MEMBER_COLUMNS)
    )


@dataclass(frozen=True)
class RegionJoin:
    """Similarity join over ``MEMBER_COLUMNS`` rows. A task handles about ``capacity`` total ``weight`` at a time."""

    threshold: Fraction
    capacity: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges from ``node`` to a smaller ``parent``, with the same components as the in-region matches."""
        leaves, edge_dfs = [], []
        while True:
            members = materialize_as_work_table(members.select(*MEMBER_COLUMNS))
            totals = members.groupBy("region").agg(
                F.sum("weight").alias("total"), count("*").alias("size")
            )
            oversized = materialize_as_work_table(
                totals.filter((col("total") > self.capacity) & (col("size") > 2))
            )
            if oversized.isEmpty():
                leaves.append(members)
                break
            with_totals = lookup_join(
                members, oversized, ["region"], deterministic_salt("node"), stored=True
            )
            measured = materialize_as_work_table(
                self._measure(with_totals.filter(col("total").isNotNull()), oversized)
            )
            members, block_pairs, inferred_edges = self._divide(measured, oversized)
            leaves += [
                with_totals.filter(col("total").isNull()).select(*MEMBER_COLUMNS),
                block_pairs,
            ]
            edge_dfs += [
                measured.select("node", col("label").alias("parent")),
                inferred_edges,
            ]
        partitioned = reduce(DataFrame.unionByName, leaves).repartition("region")
        ordered = partitioned.sortWithinPartitions(
            "region", "n_unique", xxhash64("node")
        )
        edge_dfs.append(
            ordered.select("region", "node", "shingles").mapInArrow(
                self._join, "node long, parent long"
            )
        )
        edges = reduce(DataFrame.unionByName, edge_dfs).filter(
            col("node") != col("parent")
        )
        return edges.select(
            greatest("node", "parent").alias("node"),
            least("node", "parent").alias("parent"),
        )

    def _join(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in rebatch_by_key(batches, "region"):
            nodes, shingles = (
                np.asarray(members["node"]),
                members["shingles"].to_pylist(),
            )
            bounds = [
                *np.flatnonzero(run_start_mask(np.asarray(members["region"]))),
                len(nodes),
            ]
            labels = np.concatenate(
                [
                    start
                    + metric_space.find_connected_components(
                        ShingleSets(shingles[start:end], self.threshold)
                    )
                    for start, end in pairwise(bounds)
                ]
            )
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, labels, nodes)
            yield pa.record_batch({"node": nodes, "parent": min_nodes[labels]})

    def _measure(self, members: DataFrame, oversized: DataFrame) -> DataFrame:
        """Compare each slice of an oversized region with its pivots: one representative member per hash bucket."""
        n_slices = ceil(col("total") / self.capacity)
        bucketed = members.withColumn(
            "lot", _hash_partition_id(lit(NUM_PIVOTS), "region")
        )
        best_pivot = min_by(
            struct("node", "shingles"),
            struct("n_unique", xxhash64("node", "region"), "node"),
        )
        pivots = (
            bucketed.groupBy("region", "lot")
            .agg(best_pivot.alias("pivot"))
            .join(oversized, "region")
        )
        replicated_pivots = pivots.select(
            "region",
            explode(sequence(lit(0), n_slices - 1)).alias("slice"),
            "lot",
            "pivot.*",
        )
        sliced = members.withColumn("slice", _hash_partition_id(n_slices)).groupBy(
            "region", "slice"
        )
        cogrouped = sliced.cogroup(
            materialize_as_work_table(replicated_pivots).groupBy("region", "slice")
        )
        return cogrouped.applyInArrow(
            lambda rows, pivot_rows: self._measure_slice(
                rows, pivot_rows.sort_by("lot")
            ),
            _MEASURED_DDL,
        )

    def _measure_slice(self, members: pa.Table, pivots: pa.Table) -> pa.Table:
        """Add each member's ``label`` (a connected pivot, if any), ``cells``, ``differences`` and ``need``."""
        pivot_sets = pivots["shingles"].to_pylist()
        member_sets = members["shingles"].to_pylist()
        points = ShingleSets(pivot_sets + member_sets, self.threshold)
        distances, matches = points.compare_all(
            range(len(pivots)), len(pivots) + np.arange(len(members))
        )
        pivot_labels = np.asarray(pivots["node"])[
            metric_space.find_connected_components(
                ShingleSets(pivot_sets, self.threshold)
            )
        ]
        cells = metric_space.assign_overlapping_cells(distances, self.threshold)
        differences, overlap_terms = metric_space.differences_from_consensus(
            pivot_sets, member_sets, self.threshold
        )
        return (
            members.select(MEMBER_COLUMNS)
            .append_column(
                "label",
                pa.array(
                    pivot_labels[matches.argmax(axis=0)], mask=~matches.any(axis=0)
                ),
            )
            .append_column(
                "cells", to_list_array(np.nonzero(cells.T)[1], cells.sum(axis=0))
            )
            .append_column(
                "differences",
                pa.array(
                    [diff.view(np.int64) for diff in differences], pa.list_(pa.int64())
                ),
            )
            .append_column("need", pa.array(overlap_terms, pa.int64()))
        )

    def _plans(self, measured: DataFrame, oversized: DataFrame) -> DataFrame:
        """Compute the split plan of each oversized region. Its ``core`` is the label with the largest total weight."""
        size = count("*").alias("size")
        weight = F.sum("weight").alias("weight")
        cell_members = measured.select(
            "region", "need", "node", explode("cells").alias("cell")
        )
        cells = cell_members.groupBy("region", "cell").agg(
            size, F.min(struct("need", "node")).alias("hub")
        )
        cell_stats = cells.groupBy("region").agg(
            F.sum(F.pow("size", 2)).alias("cell_pairs"), F.min("hub").alias("hub")
        )
        label_stats = (
            measured.dropna(subset="label").groupBy("region", "label").agg(weight, size)
        )
        cores = label_stats.groupBy("region").agg(
            F.max(struct("weight", "size", "label")).alias("core")
        )
        core_size, core_weight = (
            coalesce(col("core")[name], lit(0)) for name in ("size", "weight")
        )
        n_pairs = _estimate_unresolved_pairs(col("size"), core_size)
        return (
            oversized.join(cell_stats, "region")
            .join(cores, "region", "left")
            .select(
                "region",
                "hub",
                n_pairs.alias("pairs"),
                (col("cell_pairs") <= MAX_SPLIT_RATIO * n_pairs).alias("by_cells"),
                col("core.label").alias("core"),
                ceil((col("total") - core_weight) * 2 / self.capacity).alias(
                    "loose_blocks"
                ),
                ceil(core_weight * 2 / self.capacity).alias("core_blocks"),
            )
        )

    def _divide(
        self, measured: DataFrame, oversized: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the next level's members, the block pairs' members, and edges implied by the triangle inequality."""
        plans = materialize_as_work_table(self._plans(measured, oversized))
        by_cells = col("by_cells")
        loose_blocks = col("loose_blocks")
        planned = lookup_join(
            measured,
            plans,
            ["region"],
            deterministic_salt("node"),
            "inner",
            stored=True,
        )
        planned = planned.withColumn(
            "loose", coalesce(col("label") != col("core"), lit(True))
        )
        is_dense_cluster = ~by_cells & (loose_blocks > _SMALL_REGION_BLOCKS)

        differences = col("differences")
        prefix_columns = {
            "prefix": differences,
            "rest": F.size(differences),
            "rank": col("need"),
        }
        partitions = materialize_as_work_table(
            assign_overlapping_partitions(
                planned.filter(is_dense_cluster).withColumns(prefix_columns),
                self.threshold,
            )
        )
        unresolved_pairs = _estimate_unresolved_pairs(
            count("*"), count_if(~col("loose"))
        ).alias("left")
        partition_stats = (
            partitions.groupBy("region", "part")
            .agg(unresolved_pairs)
            .groupBy("region")
            .agg(F.sum("left").alias("left"))
        )
        cluster_plans = plans.filter(is_dense_cluster).join(
            partition_stats, "region", "left"
        )
        splittable = cluster_plans.filter(
            coalesce("left", lit(0)) <= MAX_SPLIT_RATIO * col("pairs")
        )
        planned = lookup_join(
            planned,
            splittable.select("region", lit(True).alias("helped")),
            ["region"],
            deterministic_salt("node"),
        )

        cell_members = planned.filter(by_cells).select(
            *MEMBER_COLUMNS, explode("cells").alias("part")
        )
        partition_members = (
            planned.filter("helped")
            .select(*MEMBER_COLUMNS)
            .join(partitions.drop("loose"), ["region", "node"])
        )
        return (
            cell_members.unionByName(partition_members).withColumn(
                "region", xxhash64("region", "part")
            ),
            _build_block_pairs(
                planned.filter(~by_cells & isnull("helped") & (loose_blocks > 0))
            ),
            planned.filter(col("need") + col("hub.need") <= 0).select(
                "node", col("hub.node").alias("parent")
            ),
        )
