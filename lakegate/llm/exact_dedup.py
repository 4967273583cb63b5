"""Find exact duplicate texts with an extendible hash index in shared storage, using only built-in Spark functions.

The index follows Fagin et al., "Extendible Hashing" (1979). A directory maps the leading bits of a text's hash key to
a bucket, and doubles whenever a bucket that uses all those bits overflows. Each partition (``owner``) holds a few
buckets covering a key range, compares the texts under each key byte by byte and chains hash collisions. A hot key
cannot be split by any directory, so its rows are spread over overflow pages assigned to the following partitions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from lakegate.llm.corpus import (
    select_id_and_text,
    get_shuffle_partitions,
    deterministic_salt,
)
from lakegate.operators.skew import lookup_join, salted_join
from lakegate.storage.workspace import materialize_as_work_table

PARTITION_BYTES = 128 << 20
KEY_BITS = 63

_MIN_PARTITION_BYTES = 4 << 10
_ROW_OVERHEAD_BYTES = 64
_BUCKETS_PER_PARTITION = 4
_LOCATION_COLUMNS = ("owner", "bucket", "page", "key")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces are not matched, which saves most work."""
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _hash_key(text: Column, key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(text), 64 - key_bits)


def _estimate_row_bytes(text: Column) -> Column:
    return (octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("load")


@dataclass(frozen=True)
class Directory:
    """An extendible hash directory. ``slots`` holds the ``local_depth`` of each of the ``2 ** depth`` key prefixes."""

    slots: DataFrame
    depth: int
    key_bits: int

    def slot(self) -> Column:
        return shiftright("key", self.key_bits - self.depth).alias("slot")

    def buckets(self) -> DataFrame:
        """Map each ``slot`` to its ``bucket``, identified by the first slot that points to it."""
        unused_bits = lit(self.depth) - col("local_depth")
        first_slot = call_function(
            "shiftleft",
            call_function("shiftright", col("slot"), unused_bits),
            unused_bits,
        )
        return self.slots.select("slot", first_slot.alias("bucket"))

    def doubled(self, overfull_slots: DataFrame) -> "Directory":
        """Return a directory one bit deeper. Overfull slots split; both children of any other slot keep its bucket."""
        flagged_slots = self.slots.join(
            overfull_slots.select("slot", lit(1).alias("split")), "slot", "left"
        )
        child_slots = explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot")
        local_depth = (col("local_depth") + coalesce("split", lit(0))).alias(
            "local_depth"
        )
        return Directory(
            materialize_as_work_table(flagged_slots.select(child_slots, local_depth)),
            self.depth + 1,
            self.key_bits,
        )


def grow_directory(
    key_sizes: DataFrame, capacity: int, depth: int, key_bits: int
) -> Directory:
    """Double a directory from ``depth`` until no bucket with multiple keys has a ``load`` above ``capacity``."""
    slots = key_sizes.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    directory = Directory(slots, depth, key_bits)
    while True:
        slot_sizes = key_sizes.groupBy(directory.slot()).agg(
            F.sum("load").alias("load"), count("*").alias("keys")
        )
        overfull_slots = slot_sizes.filter((col("load") > capacity) & (col("keys") > 1))
        if overfull_slots.isEmpty():
            return directory
        directory = directory.doubled(overfull_slots)


@dataclass(frozen=True)
class HashIndex:
    """The materialized hash index of a corpus.

    ``rows`` holds every row's ``doc_id``, ``key`` and ``digest``. ``chains`` has one file per partition (``owner``),
    with the ``chain`` of distinct texts for each ``bucket``, overflow ``page`` (0 for the primary page) and ``key``.
    """

    directory: Directory
    rows: DataFrame
    chains: DataFrame

    def groups(self) -> DataFrame:
        """Return ``key``, ``digest``, ``keep_id`` (the lowest id) and ``group_size`` for each distinct text."""
        entries = self.chains.select("page", "key", inline("chain"))
        overflow_groups = (
            entries.filter(col("page") > 0)
            .groupBy("key", "digest", "text")
            .agg(
                F.min("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
            )
        )
        return (
            entries.filter(col("page") == 0)
            .drop("page")
            .unionByName(overflow_groups)
            .drop("text")
        )


def _partition_by_bucket(
    keyed_docs: DataFrame, row_sizes: DataFrame, owner_bytes: int, key_bits: int
) -> tuple[Directory, DataFrame]:
    """Grow the directory from the ``key`` and ``load`` of ``row_sizes``, and repartition ``keyed_docs`` by bucket."""
    load = col("load")
    key_sizes = materialize_as_work_table(
        row_sizes.groupBy("key").agg(F.sum(load).alias("load"))
    )
    total_bytes = key_sizes.select(F.sum(load)).first()[0] or 1
    n_partitions = (
        min(
            max(
                get_shuffle_partitions(keyed_docs.sparkSession),
                total_bytes // owner_bytes,
            ),
            total_bytes // _MIN_PARTITION_BYTES,
        )
        + 1
    )
    capacity = total_bytes // (n_partitions * _BUCKETS_PER_PARTITION) + 1
    min_depth = min(
        math.ceil(math.log2(n_partitions * _BUCKETS_PER_PARTITION)), key_bits
    )
    # Exclude hot keys: two that each nearly fill a bucket would double the directory until their first differing bit.
    is_hot = load * 4 > capacity
    directory = grow_directory(key_sizes.filter(~is_hot), capacity, min_depth, key_bits)
    hot_keys = key_sizes.filter(is_hot).select(
        "key", ceil(load / capacity).alias("pages")
    )

    routed = lookup_join(
        keyed_docs, hot_keys, ["key"], deterministic_salt("doc_id"), stored=True
    ).withColumn("slot", directory.slot())
    routed = lookup_join(
        routed, directory.buckets(), ["slot"], deterministic_salt("doc_id"), stored=True
    )
    page = coalesce(pmod(xxhash64("doc_id"), col("pages")) + 1, lit(0))
    partition_id = (
        shiftright(col("bucket") * n_partitions, directory.depth) + page
    ) % n_partitions
    return directory, routed.withColumns(
        {"page": page, "owner": partition_id.cast("int")}
    ).repartitionById(n_partitions, "owner")


def build_index(
    docs: DataFrame, owner_bytes: int = PARTITION_BYTES, key_bits: int = KEY_BITS
) -> HashIndex:
    """Index a corpus with two scans and one shuffle of its texts, with up to about ``owner_bytes`` per partition.

    Reducing ``key_bits`` only makes the collision chains longer.
    """
    text = col("text")
    keyed_docs = (
        select_id_and_text(docs)
        .withColumn("text", normalise_whitespace(text))
        .withColumn("key", _hash_key(text, key_bits))
    )
    rows = materialize_as_work_table(
        keyed_docs.select(
            "doc_id", "key", _digest(text).alias("digest"), _estimate_row_bytes(text)
        )
    )
    directory, partitioned = _partition_by_bucket(
        keyed_docs, rows, owner_bytes, key_bits
    )
    # Both aggregations are partition-local. Only overflow pages keep their texts, for comparison across pages.
    distinct_texts = partitioned.groupBy(*_LOCATION_COLUMNS, text).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    overflow_text = when(col("page") > 0, text).alias("text")
    entry = struct(
        _digest(text).alias("digest"), "keep_id", "group_size", overflow_text
    ).alias("entry")
    chains = (
        distinct_texts.select(*_LOCATION_COLUMNS, entry)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(collect_list("entry").alias("chain"))
    )
    return HashIndex(
        directory,
        rows.drop("load"),
        materialize_as_work_table(chains.sortWithinPartitions(*_LOCATION_COLUMNS)),
    )


def find_copies(
    docs: DataFrame, owner_bytes: int = PARTITION_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Label exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are compared after collapsing runs of ASCII whitespace, and null is treated as empty. Exactly one row per
    duplicate group is marked ``kept``: the one with the lowest id, or one copy of it if that row is duplicated.
    Null ids sort last, so ``keep_id`` is null only if every id in the group is null.
    """
    index = build_index(docs, owner_bytes, key_bits)
    duplicate_groups = index.groups().filter(col("group_size") > 1)
    rows = salted_join(
        index.rows,
        duplicate_groups,
        ["key", "digest"],
        deterministic_salt("doc_id"),
        "left",
    )
    keep_id = coalesce("keep_id", "doc_id")
    is_first = (
        row_number().over(Window.partitionBy("doc_id", "digest").orderBy("key")) == 1
    )
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("doc_id").eqNullSafe(keep_id) & is_first).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, owner_bytes: int = PARTITION_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Drop exact duplicates, returning the rows that ``find_copies`` keeps with all columns unchanged.

    Full rows are partitioned by bucket and each partition emits the first row per distinct text, so the corpus is
    shuffled once and no join back is needed. Ties between rows with the same id and equal texts are broken
    deterministically by a hash of the full row.
    """
    raw_text = coalesce("row.text", lit(""))
    text = normalise_whitespace(raw_text)
    page = col("page")
    rows = docs.select(
        struct("*").alias("row"), docs["doc_id"].cast("long").alias("doc_id")
    )
    keyed_docs = rows.withColumn("key", _hash_key(text, key_bits))
    _, partitioned = _partition_by_bucket(
        keyed_docs,
        keyed_docs.select("key", _estimate_row_bytes(raw_text)),
        owner_bytes,
        key_bits,
    )

    def deduplicate_by_text(df: DataFrame, *partition_columns: str) -> DataFrame:
        order = asc_nulls_last("doc_id"), xxhash64(col("row").cast("string"))
        rank = row_number().over(
            Window.partitionBy(*partition_columns, text).orderBy(*order)
        )
        return df.withColumn("rank", rank).filter(col("rank") == 1)

    primary_rows = deduplicate_by_text(partitioned.filter(page == 0), "key", "owner")
    overflow_rows = deduplicate_by_text(partitioned.filter(page > 0), "key", "owner")
    return primary_rows.unionByName(deduplicate_by_text(overflow_rows, "key")).select(
        "row.*"
    )
