"""Group files that share rows, directly or transitively, so that they can be rolled back together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    least,
    posexplode,
    struct,
    when,
)

from lakegate.columns import NARROW_COLUMNS, REQUIRED_COLUMNS
from lakegate.operators.skew import arrival_salt, salt, with_group_aggregates
from lakegate.storage.workspace import materialize_as_work_table, discard, materialize

# Up to this many edges, no node can overload a task, and a window is cheaper than a salted join.
MAX_WINDOW_EDGES = 500_000


def _with_min_neighbor(edges_df: DataFrame, salted: bool) -> DataFrame:
    if salted:
        return with_group_aggregates(
            edges_df, ["node"], [F.min("parent").alias("least")], salt("parent")
        )
    return edges_df.withColumn(
        "least", F.min("parent").over(Window.partitionBy("node"))
    )


def _run_star_contraction(edges_df: DataFrame, salted: bool) -> DataFrame:
    """Run one large-star and one small-star step. Edges always point from the larger node to the smaller."""
    node = col("node")
    parent = col("parent")
    min_neighbor = col("least")
    bidirectional_df = edges_df.unionByName(
        edges_df.select(parent.alias("node"), node.alias("parent"))
    )
    large_star_df = (
        _with_min_neighbor(bidirectional_df, salted)
        .filter(parent > node)
        .select(parent.alias("node"), least(node, min_neighbor).alias("parent"))
    )
    source_node = when(parent == min_neighbor, node).otherwise(parent)
    return (
        _with_min_neighbor(large_star_df, salted)
        .select(source_node.alias("node"), min_neighbor.alias("parent"))
        .distinct()
    )


def _check_convergence(edges_df: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether all components are stars, i.e. every node with a parent has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "parent")).alias("end", "name")
    )
    degrees_df = endpoints_df.groupBy("name").agg(
        count("*").alias("degree"), count_if(col("end") == 0).alias("parents")
    )
    edge_count, unconverged_count = degrees_df.select(
        F.sum("parents"), count_if((col("parents") > 0) & (col("degree") > 1))
    ).first()
    return edge_count or 0, unconverged_count == 0


def connected_components(
    edges_df: DataFrame, window_links: int = MAX_WINDOW_EDGES
) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, omitting these root nodes themselves.

    Each row of ``edges_df`` has a ``node`` and a smaller ``parent``. Uses the alternating algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and path lengths
    halve at every step.
    """
    edges_df = materialize(edges_df)
    while True:
        edge_count, converged = _check_convergence(edges_df)
        if converged:
            return edges_df
        previous_edges_df = edges_df
        if edge_count > window_links:
            edges_df = materialize_as_work_table(
                _run_star_contraction(edges_df, salted=True)
            )
        else:
            edges_df = materialize(
                _run_star_contraction(
                    _run_star_contraction(edges_df, salted=False), salted=False
                )
            )
        discard(previous_edges_df)


def find_overlapping_file_groups(
    df: DataFrame,
    payload_cols: Sequence[str] = NARROW_COLUMNS,
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return each file's group, identified by its minimum file name, and the group's file and row counts.

    Files are connected if they share a row that matches on ``payload_cols`` and has no nulls in ``required_cols``.
    A shared row adds an edge from each of its files to the minimum one only, rather than between all pairs.
    """
    source_file = col("source_file")
    parent = col("parent")
    complete_df = df.dropna(subset=list(required_cols)).select(
        struct(*payload_cols).alias("content"), source_file, "row_seq"
    )
    min_max_aggs = [
        F.min(source_file).alias("parent"),
        F.max(source_file).alias("last"),
    ]
    shared_df = with_group_aggregates(
        complete_df,
        ["content"],
        min_max_aggs,
        arrival_salt(),
        having=parent != col("last"),
    )
    components_df = connected_components(
        shared_df.filter(source_file != parent)
        .select(source_file.alias("node"), parent)
        .distinct()
    )

    row_counts_df = (
        df.groupBy(source_file)
        .count()
        .join(components_df, source_file == col("node"), "left")
    )
    files_df = materialize(
        row_counts_df.select(
            source_file, coalesce(parent, source_file).alias("group_file"), "count"
        )
    )
    group_aggs = [count("*").alias("group_files"), F.sum("count").alias("group_rows")]
    grouped_df = with_group_aggregates(
        files_df, ["group_file"], group_aggs, salt(source_file)
    )
    return grouped_df.select(source_file, "group_file", "group_files", "group_rows")
