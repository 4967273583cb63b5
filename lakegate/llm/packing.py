"""Pack tokenised documents into training sequences using online sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Each task tokenises and packs its own
partition as a stream, so no shuffle is needed and only open bins (partially filled sequences) stay in memory.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from lakegate.llm.arrays import rebatch_by_text_bytes, flatten_lists, lengths_to_offsets
from lakegate.llm.corpus import prepare_worker_input
from lakegate.llm.encoders import ENCODE_BYTES, get_default_tokenizer_path, load_encoder

TOKEN_ID_BYTES = 4
MAX_OPEN_TOKENS = 16 << 20

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)
_UNAVAILABLE = 1 << 40


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, encoded as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * TOKEN_ID_BYTES : end * TOKEN_ID_BYTES],
        )


class SumOfSquaresPacker:
    """Online bin packer for one partition. ``counts[level]`` is the number of open bins holding ``level`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open_tokens = 0
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        # Change in the sum of squared counts when a bin leaves or reaches a fill level. Empty and full bins cost 0.
        self._leaving = np.array([0] + [_UNAVAILABLE] * capacity)
        self._reaching = np.array([1] * capacity + [0])

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` tokens minimises the sum of squares; ties go to the fullest."""
        cost_deltas = (
            self._leaving[: self.capacity - length + 1] + self._reaching[length:]
        )
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece to the best bin. Return a list containing that bin if it is now full, else an empty list."""
        level = self.best_level(piece.length)
        bin_pieces = [*self._take(level), piece] if level else [piece]
        level += piece.length
        if level == self.capacity:
            return [bin_pieces]
        self._windows[level].append(bin_pieces)
        self._recount(level, 1)
        return []

    def close(self, max_gap: int) -> list[list[Piece]]:
        """Flush all open bins, splitting the emptiest ones to fill gaps larger than ``max_gap`` in the others."""
        bins = [
            self._take(level)
            for level in np.repeat(np.arange(self.capacity + 1), self.counts)[
                ::-1
            ].tolist()
        ]
        filler_pieces: list[Piece] = []
        n_closed = 0
        while n_closed < len(bins):
            bin_pieces = bins[n_closed]
            n_closed += 1
            gap = self.capacity - sum(piece.length for piece in bin_pieces)
            while gap > max_gap and (filler_pieces or n_closed < len(bins)):
                filler_pieces = filler_pieces or bins.pop()
                piece = filler_pieces.pop()
                bin_pieces.append(piece.part(0, gap))
                if piece.length > gap:
                    filler_pieces.append(piece.part(gap, piece.length))
                gap -= bin_pieces[-1].length
        return [*bins, filler_pieces] if filler_pieces else bins

    def _take(self, level: int) -> list[Piece]:
        self._recount(level, -1)
        return self._windows[level].pop()

    def _recount(self, level: int, delta: int) -> None:
        self.counts[level] = new_count = int(self.counts[level]) + delta
        self.open_tokens += level * delta
        self._leaving[level] = 1 - 2 * new_count if new_count else _UNAVAILABLE
        self._reaching[level] = 1 + 2 * new_count


def _split_documents(
    batch: pa.RecordBatch, tokenizer_path: str, eos_id: int, capacity: int
) -> Iterator[Piece]:
    """Tokenise each document, append the EOS token, and split the result only if it exceeds ``capacity``."""
    token_ids, lengths = flatten_lists(load_encoder(tokenizer_path).ids(batch["text"]))
    token_ids = token_ids.astype("<u4", copy=False)
    eos_bytes = eos_id.to_bytes(TOKEN_ID_BYTES, "little")
    for doc_id, offset, length in zip(
        batch["doc_id"].to_pylist(),
        lengths_to_offsets(lengths).tolist(),
        lengths.tolist(),
    ):
        document = Piece(
            doc_id,
            0,
            length + 1,
            token_ids[offset : offset + length].tobytes() + eos_bytes,
        )
        for start in range(0, document.length, capacity):
            yield document.part(start, start + capacity)


def _to_record_batch(
    bins: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for bin_pieces, sequence_id in zip(bins, sequence_ids):
        offset = 0
        for piece in bin_pieces:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    max_gap: int = 32,
) -> DataFrame:
    """Pack documents, each terminated by ``eos_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, ``doc_tokens``,
    ``sequence_id`` (unique but not consecutive), ``offset`` in the sequence, and ``token_ids`` as little-endian
    32-bit integers. Documents longer than a sequence are split. At the end of a partition, or when more than
    ``MAX_OPEN_TOKENS`` are buffered, the emptiest bins are also split to fill gaps larger than ``max_gap``. Set
    ``max_gap=capacity`` to disable gap filling.

    A null or empty text produces only the EOS token. Rows with null ids and duplicate rows are packed normally.
    Rows are sorted within each partition first, so task retries produce the same sequences.
    """
    if capacity < 1 or max_gap < 0:
        raise ValueError("capacity must be positive and max_gap must not be negative")
    path = tokenizer_path or get_default_tokenizer_path()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in rebatch_by_text_bytes(batches, ENCODE_BYTES):
            bins = [
                full_bin
                for piece in _split_documents(batch, path, eos_id, capacity)
                for full_bin in packer.place(piece)
            ]
            if packer.open_tokens > MAX_OPEN_TOKENS:
                bins += packer.close(max_gap)
            yield _to_record_batch(bins, sequence_ids)
        yield _to_record_batch(packer.close(max_gap), sequence_ids)

    schema = (
        ", ".join(f"{name} long" for name in _INTEGER_COLUMNS) + ", token_ids binary"
    )
    return (
        prepare_worker_input(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``n_tokens``, piece start ``offsets`` and padded ``token_ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which a trainer can batch unpadded.
    """
    n_tokens = col("n_tokens")
    parts = col("parts")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("parts"),
    )
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
        * TOKEN_ID_BYTES
    )
    unpadded_ids = aggregate(
        parts["token_ids"], lit(b""), lambda acc, part: concat(acc, part)
    )
    token_ids = rpad(
        unpadded_ids, padded_bytes, lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        n_tokens,
        parts["offset"].alias("offsets"),
        token_ids.alias("token_ids"),
    )
