"""Build Burrows-Wheeler transforms of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with the block boundaries
and longest common prefixes (LCP) of Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (2017).
Their passes each order the suffixes by one more symbol. Here each pass doubles the depth, so 400 symbols take ten passes.
"""

from collections.abc import Sequence

import numpy as np

from lakegate.llm.arrays import lengths_to_offsets, run_start_mask

# Symbol alphabet: the shard terminator, the string separator, then the byte values.
END, SEPARATOR, FIRST_BYTE = 0, 1, 2

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def encode_symbols(strings: Sequence[bytes]) -> np.ndarray:
    """Encode a shard's strings as one symbol array, with a separator after each string and a final terminator."""
    symbols = (
        np.frombuffer(b" ".join([*strings, b" "]), np.uint8).astype(np.uint16)
        + FIRST_BYTE
    )
    symbols[lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        SEPARATOR
    )
    symbols[-1] = END
    return symbols


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for step in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[step : step + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[order]
        is_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(rows * is_start)
        is_tied = ~(is_start & np.roll(is_start, -1))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def merge_transforms(
    transforms: Sequence[np.ndarray], max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several transforms by the first ``max_depth`` symbols of their suffixes, using only the BWTs.

    Returns the interleave, which lists global row indices across all transforms in merged order, and each merged
    row's LCP with the previous row: ``max_depth`` if at least that long, otherwise rounded down to a power of two.

    Rows with equal prefixes so far form a block. Each pass refines a block by the block id of the suffix at a later
    offset. Each shard's rows are already in that order, so a pass only merges sorted runs and never re-sorts suffixes.
    """
    shard_offsets = lengths_to_offsets([len(transform) for transform in transforms])
    # Inverse of the last-to-first (LF) mapping: maps the row of a suffix to the row of the next shorter suffix.
    jump = np.concatenate(
        [
            np.argsort(transform, kind="stable") + offset
            for transform, offset in zip(transforms, shard_offsets)
        ]
    )
    keys = np.concatenate(transforms)[jump].astype(np.int64)
    # The last pass advances only by the remaining depth; its jump is composed from the earlier power-of-two jumps.
    remaining_depth = max_depth - (1 << (max_depth - 1).bit_length()) // 2
    last_jump = None
    block_ids = np.empty(len(keys), np.int32)
    lcp = np.zeros(len(keys), np.int32)
    jump, current_depth = jump.astype(np.int32), 1
    while True:
        # NumPy's stable sort detects each shard's sorted run and only merges the runs.
        interleave = np.argsort(keys, kind="stable")
        is_start = run_start_mask(keys.take(interleave))
        np.maximum(lcp, ~is_start * np.int32(current_depth), out=lcp)
        if current_depth == max_depth or is_start.all():
            return interleave, lcp
        block_ids[interleave] = np.cumsum(is_start, dtype=np.int32)
        if remaining_depth & current_depth:
            last_jump = jump if last_jump is None else jump.take(last_jump)
        current_depth = min(2 * current_depth, max_depth)
        keys = block_ids.astype(np.int64) << 32 | block_ids.take(
            last_jump if current_depth == max_depth else jump
        )
        jump = jump.take(jump)


def find_repeat_offsets(
    shards: Sequence[Sequence[bytes]], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index (across all shards) and offset of every repeated substring of ``length`` bytes."""
    texts = [encode_symbols(strings) for strings in shards]
    suffix_arrays = [build_suffix_array(text) for text in texts]
    interleave, lcp = merge_transforms(
        [text[sa - 1] for text, sa in zip(texts, suffix_arrays)], length
    )
    # A repeated interval is a run of merged rows whose LCP with an adjacent row is the full length.
    matches_previous = lcp == length
    repeated_rows = interleave[matches_previous | np.roll(matches_previous, -1)]

    shard_offsets = lengths_to_offsets([len(text) for text in texts])
    repeat_mask = np.zeros(shard_offsets[-1], bool)
    repeat_mask[
        np.concatenate(
            [sa + offset for sa, offset in zip(suffix_arrays, shard_offsets)]
        )[repeated_rows]
    ] = True
    ends = np.flatnonzero(np.concatenate(texts) == SEPARATOR)
    starts = ends - [len(string) for strings in shards for string in strings]
    positions = np.flatnonzero(repeat_mask)
    string_indices = np.searchsorted(starts, positions, "right") - 1
    in_bounds = (string_indices >= 0) & (positions + length <= ends[string_indices])
    return string_indices[in_bounds], (positions - starts[string_indices])[in_bounds]
