"""Remove repeated byte strings, found by merging the Burrows-Wheeler transforms of shards.

The transform of a whole corpus does not fit in one task, and merging across tasks would shuffle every suffix in every
pass. So Spark first co-locates only the text segments that can share a window. A window's *anchor* is its minimizer,
the smallest hash of its shorter substrings, and an *excerpt* is a run of windows with the same anchor. Equal windows
have equal anchors:

1. excerpts whose anchor occurs once in the corpus contain no repeats and are filtered out;
2. identical excerpts are deduplicated before any text is shuffled, and are marked as repeated in full;
3. the distinct excerpts of an anchor are sent to one task, which splits them into shards, transforms each shard and
   merges the transforms (``bwt``) to find the repeated intervals;
4. if an anchor has too many excerpts for one task, they form a smaller corpus that is searched recursively with
   longer anchors. The recursion ends at the latest when an anchor spans a whole window.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from lakegate.llm import bwt
from lakegate.llm.arrays import (
    split_balanced_ranges,
    merge_spans,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    rebatch_by_key,
)
from lakegate.llm.corpus import select_id_and_text, deterministic_salt
from lakegate.llm.shards import Shards
from lakegate.llm.tally import REQUESTS_DDL, Tally
from lakegate.operators.skew import salted_join, with_group_aggregates
from lakegate.storage.workspace import materialize_as_work_table

MAX_EXCERPTS = 256

_WINDOWS_PER_STEP = 1 << 16
_MERGE_BYTES = 1 << 15
_SHARDS_PER_MERGE = 2
_HASH_BASE = 0x2545F4914F6CDD1D

_EXCERPT_LOCATIONS_DDL = "shard long, row_no long, start long, size long, anchor long, periodic boolean, digest binary"
_EXCERPT_SPANS_DDL = "digest binary, first long, end long"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_DDL = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


@cache
def _hash_base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base and of its inverse, modulo 2 ** 64."""
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class _RepeatSearch:
    length: int
    anchor_length: int
    max_excerpts: int
    shard_bytes: int | None

    @property
    def width(self) -> int:
        """The number of candidate anchor substrings in a window."""
        return self.length - self.anchor_length + 1

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each excerpt's start offset, size in bytes and anchor, and whether it may contain internal repeats."""
        powers, inverses = _hash_base_powers(_WINDOWS_PER_STEP + self.length)
        prefix_sums = np.append(
            np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[: len(data)])
        )
        ngram_sums = (
            prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        )
        hashes = mix64(ngram_sums * inverses[: len(ngram_sums)])
        anchors = _sliding_minimum(hashes, self.width)
        is_start = run_start_mask(anchors)
        # If the minimum is unchanged after the anchor leaves the window, the anchor occurs again inside it.
        anchor_repeats = np.append(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:], False
        )
        if anchor_repeats.any():
            # Only periodic text keeps the same anchor for long. Split these runs to bound the excerpt size.
            positions = np.arange(len(anchors))
            is_start = (
                positions - np.maximum.accumulate(positions * is_start)
            ) % self.width == 0
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(anchors)) + self.length - 1
        return (
            starts,
            sizes,
            mix64(anchors[starts]).view(np.int64),
            np.logical_or.reduceat(anchor_repeats, starts),
        )

    def _excerpts(self, texts: list[bytes]) -> np.ndarray:
        """Return five arrays with one entry per excerpt: the text index, then the four outputs of ``_runs``."""
        chunks = [np.zeros((5, 0), np.int64)]
        for text_index, text in enumerate(texts):
            data = np.frombuffer(text, np.uint8)
            for offset in range(0, len(data) - self.length + 1, _WINDOWS_PER_STEP):
                starts, *rest = self._runs(
                    data[offset : offset + _WINDOWS_PER_STEP + self.length - 1]
                )
                chunks.append(
                    np.array([np.full(len(starts), text_index), starts + offset, *rest])
                )
        return np.concatenate(chunks, axis=1)

    def _shared_places(self, shards: Shards) -> DataFrame:
        """Return the location and digest of each excerpt whose anchor occurs more than once."""
        tally = Tally.for_corpus(shards, (self.width + 1) / 2)

        def build_requests(shard: pa.Table) -> pa.Table:
            return tally.ask(
                shard, self._excerpts(shard["text"].to_pylist())[3].view(np.uint64)
            )

        def filter_shared(shard: pa.Table, responses: pa.Table) -> pa.Table:
            texts = shard["text"].to_pylist()
            excerpts = self._excerpts(texts)
            is_shared = (tally.counts(responses, excerpts[3].view(np.uint64)) > 1) | (
                excerpts[4] == 1
            )
            text_indices, starts, sizes, anchors, periodic = excerpts[:, is_shared]
            slices = zip(
                text_indices.tolist(), starts.tolist(), (starts + sizes).tolist()
            )
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(texts[i][start:end])
                    for i, start, end in slices
                ],
                pa.binary(),
            )
            row_keys = {
                name: shard[name].take(text_indices) for name in ("shard", "row_no")
            }
            columns = {
                "start": starts,
                "size": sizes,
                "anchor": anchors,
                "periodic": periodic == 1,
                "digest": digests,
            }
            return pa.table(row_keys | columns)

        return shards.map_with(
            tally.answer(shards.map(build_requests, REQUESTS_DDL)),
            filter_shared,
            _EXCERPT_LOCATIONS_DDL,
        )

    def _merge(self, excerpts: pa.Table) -> pa.Table:
        """Find repeated spans in ``excerpts``. Adjacent excerpts share an anchor, so they are sharded round-robin."""
        shard_rows = [
            np.arange(i, len(excerpts), _SHARDS_PER_MERGE)
            for i in range(_SHARDS_PER_MERGE)
        ]
        string_ids, offsets = bwt.find_repeat_offsets(
            [excerpts["text"].take(rows).to_pylist() for rows in shard_rows],
            self.length,
        )
        starts, ends = merge_spans(
            string_ids << 32 | offsets, (string_ids << 32 | offsets) + self.length
        )
        digests = excerpts["digest"].take(np.concatenate(shard_rows)[starts >> 32])
        return pa.table(
            {"digest": digests, "first": starts & 0xFFFFFFFF, "end": ends & 0xFFFFFFFF}
        )

    def _merge_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Process a task's anchors in chunks that fit in the CPU cache."""
        for excerpts in rebatch_by_key(batches, "anchor"):
            bounds = np.append(
                np.flatnonzero(run_start_mask(np.asarray(excerpts["anchor"]))),
                len(excerpts),
            )
            sizes = np.diff(
                lengths_to_offsets(np.asarray(pc.binary_length(excerpts["text"])))[
                    bounds
                ]
            )
            for start, end in split_balanced_ranges(sizes, _MERGE_BYTES):
                yield from self._merge(
                    excerpts[bounds[start] : bounds[end]]
                ).to_batches()

    def repeated_spans(self, shards: Shards) -> DataFrame:
        """Return spans (``shard``, ``row_no``, ``start``, ``end``) that cover all repeated windows and may overlap."""
        locations = materialize_as_work_table(self._shared_places(shards))
        n_copies = col("copies")
        n_excerpts = col("siblings")
        start = col("start")
        distinct_excerpts = materialize_as_work_table(
            locations.groupBy("anchor", "digest", "size", "periodic").agg(
                count("*").alias("copies"),
                F.min(struct("shard", "row_no", "start")).alias("place"),
            )
        )
        aggregates = [
            count("*").alias("siblings"),
            F.min(n_copies).alias("fewest"),
            F.max("periodic").alias("any"),
        ]
        needs_search = ((n_excerpts > 1) | col("any")) & (col("fewest") == 1)
        is_hot_anchor = (n_excerpts > self.max_excerpts) & lit(
            self.anchor_length < self.length
        )
        candidates = with_group_aggregates(
            distinct_excerpts,
            ["anchor"],
            aggregates,
            deterministic_salt("digest"),
            having=needs_search,
        ).select("place.*", "size", "anchor", "digest", is_hot_anchor.alias("crowded"))
        excerpts = materialize_as_work_table(
            shards.map_with(
                candidates,
                _extract_excerpts,
                "anchor long, digest binary, crowded boolean, text binary",
            )
        )

        partitioned = (
            excerpts.filter(~col("crowded"))
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        excerpt_spans = partitioned.mapInArrow(
            self._merge_all, _EXCERPT_SPANS_DDL
        ).unionByName(
            distinct_excerpts.filter(n_copies > 1).select(
                "digest", lit(0).alias("first"), col("size").alias("end")
            )
        )
        hot_excerpts = excerpts.filter("crowded").select(
            col("digest").alias("doc_id"), "text"
        )
        if not hot_excerpts.isEmpty():
            corpus = Shards.store(hot_excerpts, self.shard_bytes)
            recursive_spans = replace(
                self, anchor_length=self.length - (self.width - 1) // 4
            ).repeated_spans(corpus)
            excerpt_spans = excerpt_spans.unionByName(
                corpus.map_with(
                    recursive_spans, _merge_spans_by_digest, _EXCERPT_SPANS_DDL
                )
            )
        spans = salted_join(
            locations,
            excerpt_spans,
            ["digest"],
            deterministic_salt("row_no", "start"),
            "inner",
        )
        return spans.select(
            "shard",
            "row_no",
            (start + col("first")).alias("start"),
            (start + col("end")).alias("end"),
        )


def _extract_excerpts(shard: pa.Table, candidates: pa.Table) -> pa.Table:
    """Extract the candidate excerpts from a shard's texts, in text order so that their overlaps compress well."""
    candidates = candidates.sort_by([("row_no", "ascending"), ("start", "ascending")])
    texts = dict(zip(shard["row_no"].to_pylist(), shard["text"].to_pylist()))
    locations = zip(
        *(candidates[name].to_pylist() for name in ("row_no", "start", "size"))
    )
    excerpts = pa.array(
        [texts[row_no][start : start + size] for row_no, start, size in locations],
        pa.binary(),
    )
    return candidates.select(["anchor", "digest", "crowded"]).append_column(
        "text", excerpts
    )


def _merge_shard_spans(
    shard: pa.Table, spans: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a shard's spans into maximal spans and return their text indices, starts and ends, in sorted order."""
    row_bits = (
        np.searchsorted(np.asarray(shard["row_no"]), np.asarray(spans["row_no"])) << 32
    )
    starts, ends = merge_spans(
        row_bits | np.asarray(spans["start"]), row_bits | np.asarray(spans["end"])
    )
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _merge_spans_by_digest(excerpts: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge the spans from a recursive search, which would otherwise multiply at each level."""
    rows, starts, ends = _merge_shard_spans(excerpts, spans)
    return pa.table(
        {"digest": excerpts["doc_id"].take(rows), "first": starts, "end": ends}
    )


def _cut(shard: pa.Table, spans: pa.Table) -> pa.Table:
    rows, starts, ends = (
        column.tolist() for column in _merge_shard_spans(shard, spans)
    )
    bounds = np.searchsorted(rows, np.arange(len(shard) + 1)).tolist()
    deduplicated = pa.array(
        [
            b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *ends[first:last]], [*starts[first:last], None]
                )
            )
            for text, first, last in zip(shard["text"].to_pylist(), bounds, bounds[1:])
        ],
        pa.binary(),
    )
    n_bytes = pc.binary_length(shard["text"]).cast(pa.int64())
    removed_spans = pa.ListArray.from_arrays(
        bounds, pa.array(list(zip(starts, ends)), _SPAN_TYPE)
    )
    columns = [
        shard["doc_id"],
        n_bytes,
        pc.subtract(n_bytes, pc.binary_length(deduplicated)),
        removed_spans,
        deduplicated,
    ]
    return pa.table(columns, ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    max_excerpts: int = MAX_EXCERPTS,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs at another position, in any text.

    Returns per row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the ``kept`` bytes,
    which may end mid-character. Matches never cross texts, may overlap, and are detected on the original input.
    ``max_excerpts`` limits the excerpts per anchor sent to one task and does not affect the result.

    Null and empty texts have no bytes. Ids are only passed through, so they may be null or duplicated; a duplicate row
    counts as another occurrence of its text. Long texts are processed in chunks.
    """
    if length < 1:
        raise ValueError("length must be positive")
    shards = Shards.store(
        select_id_and_text(docs).withColumn("text", col("text").cast("binary")),
        shard_bytes,
    )
    search = _RepeatSearch(length, (length + 2) // 3, max_excerpts, shard_bytes)
    return shards.map_with(search.repeated_spans(shards), _cut, _RESULT_DDL)
