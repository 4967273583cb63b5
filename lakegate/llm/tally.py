"""Compute the corpus-wide count of each fingerprint in every shard.

This is a grouped count joined back to its rows, for billions of keys that mostly occur once. Each shard pre-aggregates
its fingerprints, so even one that appears in every document costs one record per shard. Records are packed into one
row per shard and bucket for the shuffle, at five bytes each instead of thirty for a Spark row.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakegate.llm.arrays import lengths_to_offsets, run_start_mask
from lakegate.llm.corpus import get_shuffle_partitions
from lakegate.llm.shards import Shards

REQUESTS_DDL = "shard long, bucket long, cells binary, checks binary, counts binary"
BUCKET_RECORDS = 1 << 20

_CELL_BITS = 32


def _factorise(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct value of one or two columns, in sorted order, and each row's integer code."""
    order = np.argsort(columns[0]) if len(columns) == 1 else np.lexsort(columns[::-1])
    is_run_start = run_start_mask(*(column[order] for column in columns))
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], codes


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())],
        pa.binary(),
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass(frozen=True)
class Tally:
    """A distributed fingerprint counter that saturates at the maximum value of ``count_type``.

    A fingerprint is identified by its bucket and 32 more bits, so about one in 4,000 collides with another. Collisions
    only overcount, so a count of 1 is always correct. With additional 64-bit checksums, the counts are exact.
    """

    buckets: int
    count_type: str = "u1"

    @classmethod
    def for_corpus(
        cls, shards: Shards, bytes_per_fingerprint: float, count_type: str = "u1"
    ) -> "Tally":
        """Create a counter with enough buckets for one fingerprint per ``bytes_per_fingerprint`` bytes of text."""
        min_buckets = (
            int(shards.total_bytes / bytes_per_fingerprint) // BUCKET_RECORDS + 1
        )
        return cls(
            max(min_buckets, get_shuffle_partitions(shards.table.sparkSession)),
            count_type,
        )

    def ask(
        self,
        shard: pa.Table,
        fingerprints: np.ndarray,
        checksums: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a shard's count requests (``REQUESTS_DDL``): its distinct fingerprints and local counts, by bucket."""
        cells = self._cells(fingerprints)
        if checksums is None:
            (cells, counts), checksums = np.unique(cells, return_counts=True), np.zeros(
                0, np.uint64
            )
        else:
            rows, codes = _factorise(cells, checksums)
            cells = cells[rows]
            checksums = checksums[rows]
            counts = np.bincount(codes)
        buckets = (cells >> np.uint64(_CELL_BITS)).astype(np.int64)
        bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(cells))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(bounds) - 1),
                "bucket": buckets[bounds[:-1]],
                "cells": _pack_binary(cells.astype("<u4"), bounds),
                "checks": _pack_binary(checksums.astype("<u8"), bounds),
                "counts": _pack_binary(self._clipped(counts), bounds),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the corpus-wide ``counts`` of the records in each request row."""
        return requests.groupBy("bucket").applyInArrow(
            lambda bucket: self._add_up(bucket),
            "shard long, bucket long, counts binary",
        )

    def counts(
        self,
        responses: pa.Table,
        fingerprints: np.ndarray,
        checksums: np.ndarray | None = None,
    ) -> np.ndarray:
        """Look up the corpus-wide count of each fingerprint that a shard requested."""
        _, codes = _factorise(
            self._cells(fingerprints), *([] if checksums is None else [checksums])
        )
        return _unpack_binary(responses.sort_by("bucket")["counts"], self.count_type)[
            codes
        ]

    def _cells(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints % np.uint64(self.buckets << _CELL_BITS)

    def _clipped(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(counts, np.iinfo(self.count_type).max).astype(self.count_type)

    def _add_up(self, bucket: pa.Table) -> pa.Table:
        cells = _unpack_binary(bucket["cells"], "<u4")
        checksums = _unpack_binary(bucket["checks"], "<u8")
        _, codes = _factorise(cells, *([checksums] if len(checksums) else []))
        totals = self._clipped(
            np.bincount(codes, _unpack_binary(bucket["counts"], self.count_type))
        )
        bounds = lengths_to_offsets(
            np.asarray(pc.binary_length(bucket["cells"])) // cells.itemsize
        )
        return bucket.select(["shard", "bucket"]).append_column(
            "counts", _pack_binary(totals[codes], bounds)
        )
