"""Find documents that contain most of a benchmark item, even if its passages are reordered.

Documents and items are joined on *seeds*, their n-grams of ``min_match`` tokens. Candidate pairs whose seeds cover
enough of the item are then verified by greedy string tiling (``tiling``). Every tile is fully covered by seeds, so a
bounded-size Bloom filter prunes each document to the matching spans during the scan, and full texts are not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
)

from lakegate.llm.arrays import rebatch_by_text_bytes, spans_to_mask, to_list_array
from lakegate.llm.corpus import (
    prepare_worker_input,
    row_key,
    deterministic_salt,
    text_or_empty,
)
from lakegate.llm.tiling import find_greedy_tiles
from lakegate.llm.words import TokenisedTexts, normalise_texts, hash_ngrams
from lakegate.operators.skew import lookup_join, with_group_aggregates
from lakegate.storage.workspace import materialize_as_work_table

MIN_MATCH = 4
MIN_COVERAGE = 0.5
COMMON_SEED_ITEMS = 32
MAX_FILTER_BYTES = 16 << 20

# Sentinel for the tokens pruned between two spans of a document, so that no tile crosses the gap.
_GAP_TOKEN = 0


@dataclass(frozen=True)
class _SeedFilter:
    """A Bloom filter that sets two bits of one 64-bit word per seed. Saturation only adds false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "_SeedFilter":
        n_words = min(2 * seeds.count() + 1, MAX_FILTER_BYTES // 8)
        seed = col("seed")
        low, high = (
            call_function("shiftleft", lit(1).cast("long"), cls._bit(seed, shift))
            for shift in (0, 6)
        )
        masks = (
            seeds.groupBy(shiftrightunsigned(seed, 12) % n_words)
            .agg(bit_or(low.bitwiseOR(high)))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[np.asarray(masks[0])] = np.asarray(masks[1])
        return cls(words.view(np.uint64))

    @staticmethod
    def _bit(seed: Column, shift: int) -> Column:
        return shiftrightunsigned(seed, shift).bitwiseAND(63).cast("int")

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        words = self.words[((seeds >> 12) % len(self.words)).astype(np.int64)]
        return (words >> (seeds & 63) & words >> (seeds >> 6 & 63) & 1).astype(bool)


def _tokenise_with_seeds(
    rows: DataFrame, min_match: int, seed_filter: Broadcast | None = None
) -> DataFrame:
    """Replace ``text`` with hashed ``tokens`` and ``seeds``. With a filter, keep only spans whose seeds pass it."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            words = TokenisedTexts(normalise_texts(batch["text"]))
            tokens = words.hashes()
            starts = words.window_starts(min_match)
            lengths = words.lengths
            seeds = hash_ngrams(tokens, starts, min_match)
            if seed_filter is not None:
                may_match = seed_filter.value.may_hold(seeds)
                starts = starts[may_match]
                seeds = seeds[may_match]
                in_seed = spans_to_mask(len(tokens), starts, starts + min_match)
                keep_mask = in_seed | np.roll(in_seed, 1)
                keep_mask[words.offsets[:-1][lengths > 0]] = in_seed[
                    words.offsets[:-1][lengths > 0]
                ]
                tokens = np.where(in_seed[keep_mask], tokens[keep_mask], _GAP_TOKEN)
                lengths = words.per_text(keep_mask)
            result = batch.drop_columns("text").append_column(
                "tokens", to_list_array(tokens.view(np.int64), lengths)
            )
            yield result.append_column(
                "seeds", to_list_array(seeds.view(np.int64), words.per_text(starts))
            )

    return rows.mapInArrow(
        tokenise,
        f"{rows.drop('text').schema.toDDL()}, tokens array<long>, seeds array<long>",
    )


def _count_covered_tokens(starts: Column, min_match: int) -> Column:
    """Count the tokens covered by the seeds at the given start positions."""
    return F.size(
        array_distinct(
            flatten(transform(starts, lambda pos: sequence(pos, pos + min_match - 1)))
        )
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index of ``seed``, ``item_key``, seed positions (``places``) and tokens to cover (``need``).

    A phrase shared by many items would pair each of them with every document that contains it. An item's common seeds
    are pruned if they cannot reach ``min_coverage`` alone, and are then counted as matched to avoid false negatives.
    """
    is_common = col("items") > COMMON_SEED_ITEMS
    size = col("size")
    seeds = items.select(
        "item_key",
        F.size("tokens").alias("size"),
        posexplode("seeds").alias("place", "seed"),
    )
    seeds = seeds.groupBy("item_key", "size", "seed").agg(
        collect_list("place").alias("places")
    )
    seed_counts = with_group_aggregates(
        seeds, ["seed"], [count("*").alias("items")], deterministic_salt("item_key")
    )
    by_item = seed_counts.groupBy("item_key", "size").agg(
        _count_covered_tokens(
            flatten(collect_list(when(is_common, col("places")))), min_match
        ).alias("granted"),
        collect_list(struct("seed", "places", "items")).alias("seeds"),
    )
    can_prune = col("granted") / size < min_coverage
    postings = by_item.select("item_key", size, "granted", inline("seeds")).filter(
        ~(can_prune & is_common)
    )
    required_tokens = floor(size * min_coverage) - when(
        can_prune, col("granted")
    ).otherwise(0)
    return postings.select("seed", "item_key", "places", required_tokens.alias("need"))


def _tile_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_pairs = zip(batch["item_tokens"], batch["tokens"])
            tiles = [
                find_greedy_tiles(item.as_py(), doc.as_py(), min_match)
                for item, doc in token_pairs
            ]
            spans = [
                sorted((tile.pattern_start, tile.length) for tile in pair_tiles)
                for pair_tiles in tiles
            ]
            tiles_type = pa.list_(
                pa.struct([("start", pa.int32()), ("length", pa.int32())])
            )
            yield batch.drop_columns(["item_tokens", "tokens"]).append_column(
                "tiles", pa.array(spans, tiles_type)
            )

    passthrough_ddl = pairs.drop("item_tokens", "tokens").schema.toDDL()
    return pairs.mapInArrow(
        tile_batches, f"{passthrough_ddl}, tiles array<struct<start: int, length: int>>"
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return all rows (``doc_id``, ``key``) and the leaks (``key``, ``item_id``, ``coverage``, ``tiles``)."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    text = col("text")
    keyed_docs = prepare_worker_input(docs).withColumn(
        "key", row_key(col("doc_id"), text)
    )
    items = benchmark.select(
        "item_id", text_or_empty(benchmark).alias("text")
    ).distinct()
    items = materialize_as_work_table(
        _tokenise_with_seeds(
            items.withColumn("item_key", row_key(col("item_id"), text)), min_match
        )
    )
    seed_filter = _SeedFilter.of(items.select(explode("seeds").alias("seed")))
    rows = materialize_as_work_table(
        _tokenise_with_seeds(
            keyed_docs, min_match, docs.sparkSession.sparkContext.broadcast(seed_filter)
        )
    )

    candidates = rows.filter(F.size("seeds") > 0)
    seeds = candidates.select("key", explode(array_distinct("seeds")).alias("seed"))
    hits = lookup_join(
        seeds,
        _build_seed_index(items, min_match, min_coverage),
        ["seed"],
        deterministic_salt("key"),
        "inner",
    )
    covered_tokens = _count_covered_tokens(
        flatten(collect_set("places")), min_match
    ).alias("reach")
    pairs = (
        hits.groupBy("key", "item_key", "need")
        .agg(covered_tokens)
        .filter(col("reach") >= col("need"))
    )
    pairs = pairs.select("key", "item_key").join(
        candidates.select("key", "tokens").distinct(), "key"
    )
    patterns = items.select(
        "item_key",
        "item_id",
        F.size("tokens").alias("size"),
        col("tokens").alias("item_tokens"),
    )
    tiled = _tile_pairs(
        lookup_join(
            pairs,
            patterns,
            ["item_key"],
            deterministic_salt("key"),
            "inner",
            stored=True,
        ),
        min_match,
    )
    coverage = aggregate(
        "tiles.length", lit(0), lambda total, length: total + length
    ) / col("size")
    leaks = tiled.select("key", "item_id", coverage.alias("coverage"), "tiles").filter(
        col("coverage") >= min_coverage
    )
    return rows.select("doc_id", "key"), leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag each row whose tiles cover at least ``min_coverage`` of any benchmark item (``item_id``, ``text``).

    Tokens are lower-cased alphanumeric runs, and a tile is a match of at least ``min_match`` tokens. Returns
    ``doc_id``, ``contaminated`` and ``n_items``, plus the ``item_id``, ``coverage`` and ``tiles`` of the item with
    the highest coverage, with ties broken by lowest id. Tile offsets are token positions in the item. A clean row has
    a null ``item_id``, coverage 0 and no tiles.

    A text or item that is null or has fewer than ``min_match`` tokens never matches. Duplicate items count once. Rows
    with null or duplicate ids are each evaluated on their own text.
    """
    rows, leaks = _find_contamination(docs, benchmark, min_match, min_coverage)
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    ).alias("best")
    results = rows.join(
        leaks.groupBy("key").agg(count("*").alias("n_items"), best_match), "key", "left"
    )
    return results.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.tiles", array()).alias("tiles"),
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, leaving all columns unchanged."""
    _, leaks = _find_contamination(docs, benchmark, min_match, min_coverage)
    rows = docs.select(
        struct("*").alias("row"),
        row_key(docs["doc_id"], text_or_empty(docs)).alias("key"),
    )
    return rows.join(
        materialize_as_work_table(leaks.select("key").distinct()), "key", "left_anti"
    ).select("row.*")
