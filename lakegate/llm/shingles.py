"""Build the shingle sets of a corpus and group them into candidate regions that contain all similar pairs.

Unrelated texts are all at a Jaccard distance of nearly 1 from each other and from any pivot, so pivots cannot separate
them. The prefix filter (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007) can, with no false negatives:
when every set is sorted by ascending shingle frequency, two similar sets share one of their first few shingles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, struct

from lakegate.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from lakegate.llm.corpus import deterministic_salt
from lakegate.llm.shards import Shards
from lakegate.llm.tally import REQUESTS_DDL, Tally
from lakegate.llm.words import TokenisedTexts, hash_ngrams
from lakegate.operators.skew import with_group_aggregates

SHINGLE_DTYPE = np.dtype("<u8")

_BYTES_PER_WORD = 6
_SHINGLE_SETS_DDL = "shard long, row_no long, doc_id long, n_shingles long, n_unique long, prefix array<long>, shingles binary"


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit word n-gram hashes. A text under ``shingle_size`` words is one n-gram."""
    words = TokenisedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(
        word_hashes, words.window_starts(shingle_size), shingle_size
    )
    sets = np.split(
        ngram_hashes,
        lengths_to_offsets(np.maximum(words.lengths - shingle_size + 1, 0))[1:-1],
    )
    for row in np.flatnonzero((words.lengths > 0) & (words.lengths < shingle_size)):
        sets[row] = hash_ngrams(
            word_hashes, words.offsets[row : row + 1], words.lengths[row]
        )
    return [
        sorted_hashes[run_start_mask(sorted_hashes)]
        for sorted_hashes in map(np.sort, sets)
    ]


@dataclass(frozen=True)
class _PrefixBuilder:
    size: int
    threshold: Fraction
    tally: Tally

    def ask(self, shard: pa.Table) -> pa.Table:
        return self.tally.ask(
            shard, np.concatenate(compute_shingle_sets(shard["text"], self.size))
        )

    def take(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        sets = compute_shingle_sets(shard["text"], self.size)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        counts = self.tally.counts(responses, np.concatenate(sets))
        n_unique = np.diff(lengths_to_offsets(counts == 1)[offsets])
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        prefix_lengths = np.minimum(sizes - min_overlap + 1, sizes)
        prefixes = [np.zeros(0, np.uint64)]
        shingles = [None] * len(sets)
        for row in np.flatnonzero(prefix_lengths > n_unique):
            frequency_order = np.argsort(
                counts[offsets[row] : offsets[row + 1]], kind="stable"
            )
            prefixes.append(
                sets[row][frequency_order[n_unique[row] : prefix_lengths[row]]]
            )
            shingles[row] = sets[row].astype(SHINGLE_DTYPE).tobytes()
        return pa.table(
            {name: shard[name] for name in ("shard", "row_no", "doc_id")}
            | {
                "n_shingles": sizes,
                "n_unique": n_unique,
                "prefix": to_list_array(
                    np.concatenate(prefixes).view(np.int64),
                    np.maximum(prefix_lengths - n_unique, 0),
                ),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )


def build_sets_with_prefixes(
    shards: Shards, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``n_shingles``, ``n_unique`` (shingles in no other row) and ``prefix`` without unique shingles.

    Only a row with a non-empty prefix can be similar to another, so the packed ``shingles`` are null for the rest.
    """
    tally = Tally.for_corpus(shards, _BYTES_PER_WORD, "<u2")
    builder = _PrefixBuilder(shingle_size, threshold, tally)
    return shards.map_with(
        tally.answer(shards.map(builder.ask, REQUESTS_DDL)),
        builder.take,
        _SHINGLE_SETS_DDL,
    )


def assign_overlapping_partitions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``region``'s members to overlapping partitions, so that every candidate pair shares a ``part``.

    A pair matches if its overlap times ``2 (numerator + denominator)`` of the threshold is at least the sum of its
    members' ``need``. The overlap is bounded by the shingles remaining from the first shared one, and ``rest`` is the
    number remaining from the start of a member's ``prefix``. Pairs without a ``loose`` member need not be covered.

    Members that contain a shingle go to the partition of the one with the lowest ``rank``, so a near-duplicate cluster
    forms few partitions, however many shingles it shares. A positional filter skips a shingle if no member's overlap
    bound allows a match with an equal ``need``, and skips a member if its bound fails even for the minimum ``need``.
    """
    overlap_term = col("need")
    overlap_bound = (
        (col("rest") - col("place")).cast("long")
        * 2
        * sum(threshold.as_integer_ratio())
    )
    exploded_prefix = posexplode("prefix").alias("place", "shingle")
    postings = members.select(
        "region", "node", "loose", "rank", "need", "rest", exploded_prefix
    )
    aggregates = [
        (
            (count("*") > 1) & F.max("loose") & F.max(overlap_bound >= 2 * overlap_term)
        ).alias("forms_part"),
        F.min(overlap_term).alias("least_need"),
        F.min(struct("rank", "node"))["node"].alias("part"),
    ]
    shared_postings = with_group_aggregates(
        postings,
        ["region", "shingle"],
        aggregates,
        deterministic_salt("node"),
        col("forms_part"),
    )
    return (
        shared_postings.filter(overlap_bound >= overlap_term + col("least_need"))
        .select("region", "part", "node", "loose")
        .distinct()
    )


def assign_initial_regions(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``region``, ``node``) rows where any two similar nodes of ``build_sets_with_prefixes`` share a region."""
    size = col("n_shingles")
    n_unique = col("n_unique")
    root_region_columns = {"region": lit(0), "loose": lit(True)}
    prefix_columns = {
        "rank": n_unique,
        "need": size * (2 * threshold.numerator),
        "rest": size - n_unique,
    }
    partitions = assign_overlapping_partitions(
        nodes.withColumns(root_region_columns | prefix_columns), threshold
    )
    return partitions.select(col("part").alias("region"), "node")
