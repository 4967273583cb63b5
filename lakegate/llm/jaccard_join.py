"""Cluster near-duplicates with an exact metric-space similarity join on the Jaccard distance of word shingles.

Identical shingle sets are first collapsed into one node, and nodes are assigned to initial regions (``shingles``).
Regions are then recursively partitioned and joined using pivots and triangle-inequality windows, across tasks
(``regions``) and within them (``metric_space``). Clusters are the connected components of the resulting edges.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sha2, struct, when

from lakegate.columns import quoted
from lakegate.llm.corpus import select_id_and_text, deterministic_salt, text_or_empty
from lakegate.llm.regions import RegionJoin
from lakegate.llm.shards import Shards
from lakegate.llm.shingles import assign_initial_regions, build_sets_with_prefixes
from lakegate.operators.overlaps import connected_components
from lakegate.operators.skew import salted_join, with_group_aggregates
from lakegate.storage.workspace import materialize_as_work_table

REGION_SHINGLES = 1 << 21

# Minimum node weight in shingles, which bounds a region's pair count as well as its size in bytes.
_NODE_WEIGHT = 1 << 11


def _cluster_rows(
    shards: Shards, shingle_words: int, threshold: float, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets of all rows, and the candidate duplicates with the ``first`` row of their component."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    shingle_sets = materialize_as_work_table(
        build_sets_with_prefixes(shards, shingle_words, exact_threshold).withColumn(
            "digest", sha2("shingles", 256)
        )
    )
    candidates = shingle_sets.filter(col("digest").isNotNull()).select(
        "shard", "row_no", "doc_id", "digest"
    )
    rows = materialize_as_work_table(
        with_group_aggregates(
            candidates,
            ["digest"],
            [F.min("row_no").alias("node")],
            deterministic_salt("row_no"),
        )
    )
    nodes = shingle_sets.withColumnRenamed("row_no", "node").filter(
        col("digest").isNotNull()
    )
    distinct_nodes = nodes.join(
        rows.filter(col("row_no") == col("node")), "node", "left_semi"
    )

    weight = greatest("n_shingles", lit(_NODE_WEIGHT)).alias("weight")
    members = assign_initial_regions(distinct_nodes, exact_threshold).join(
        nodes.select("node", "n_unique", weight, "shingles"), "node"
    )
    components = connected_components(
        RegionJoin(exact_threshold, capacity).links(members).distinct(), window_links=0
    )
    clustered = salted_join(
        rows, components, ["node"], deterministic_salt("row_no"), "left"
    )
    clustered = clustered.select(
        "shard", "row_no", "doc_id", coalesce("parent", "node").alias("root")
    )
    first_row = F.min(struct(col("doc_id").isNull(), "doc_id", "row_no")).alias("first")
    return shingle_sets, with_group_aggregates(
        clustered, ["root"], [first_row], deterministic_salt("row_no")
    )


def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_shingles: int = REGION_SHINGLES,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Texts are split into words on ASCII whitespace, with A to Z lower-cased. A text's shingle set holds its distinct
    n-grams of ``shingle_words`` words as 64-bit hashes; a shorter text is a single shingle. Two texts match if their
    Jaccard similarity is at least ``threshold``. ``region_shingles`` limits the join size per task and does not affect
    the result.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows match like any other
    duplicates, and each gets an output row. Null ids sort last. Rows match on text only, not on a shared id.
    """
    shards = Shards.store(select_id_and_text(docs), shard_bytes)
    shingle_sets, clustered = _cluster_rows(
        shards, shingle_words, threshold, region_shingles
    )
    labelled = shingle_sets.join(
        clustered.select("row_no", col("first.doc_id").alias("least")), "row_no", "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Keep one row with the lowest id from each ``similar_groups`` cluster, leaving all columns unchanged."""
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name != "text"
    }
    base_columns = [
        docs["doc_id"].cast("long"),
        text_or_empty(docs).alias("text"),
        docs["text"].isNotNull().alias("has_text"),
    ]
    shards = Shards.store(
        docs.select(
            *base_columns,
            *(docs[quoted(name)].alias(alias) for name, alias in aliases.items()),
        )
    )
    _, clustered = _cluster_rows(shards, shingle_words, threshold, region_shingles)
    deduplicated = shards.without(
        clustered.filter(col("row_no") != col("first.row_no"))
    )
    text = when(col("has_text"), col("text"))
    return deduplicated.select(
        *(aliases.get(name, text) for name in docs.columns)
    ).toDF(*docs.columns)
