"""Greedy string tiling of two token sequences.

Implements the algorithm from Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Tile(NamedTuple):
    """A match of ``length`` tokens starting at ``pattern_start`` and ``text_start``."""

    pattern_start: int
    text_start: int
    length: int


def _rolling_hashes(
    tokens: Sequence[int], unmarked: bytearray, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of every window of ``length`` consecutive unmarked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    window_hash = run_length = 0
    for i, token in enumerate(tokens):
        if not unmarked[i]:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[i - length] * base_power if run_length > length else 0)
        ) % _MODULUS
        if run_length >= length:
            yield i - length + 1, window_hash


class _GreedyTiler:
    def __init__(self, pattern: Sequence[int], text: Sequence[int]):
        self.pattern, self.text = pattern, text
        self.pattern_free = bytearray([1]) * len(pattern)
        self.text_free = bytearray([1]) * len(text)

    def matches(self, p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(self.pattern) and 0 <= t < len(self.text)
        return bool(
            in_bounds
            and self.pattern[p] == self.text[t]
            and self.pattern_free[p]
            and self.text_free[t]
        )

    def maximal_matches(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (-length, pattern start, text start) for maximal unmarked matches of at least ``min_length`` tokens."""
        starts_by_hash = defaultdict(list)
        for p, window_hash in _rolling_hashes(
            self.pattern, self.pattern_free, min_length
        ):
            starts_by_hash[window_hash].append(p)
        for t, window_hash in (
            _rolling_hashes(self.text, self.text_free, min_length)
            if starts_by_hash
            else ()
        ):
            for p in starts_by_hash.get(window_hash, ()):
                if not self.matches(p - 1, t - 1):
                    length = 0
                    while self.matches(p + length, t + length):
                        length += 1
                    if length >= min_length:
                        yield -length, p, t

    def mark(self, min_length: int) -> Iterator[Tile]:
        """Turn matches into tiles, longest first. The unmarked parts of a partially occluded match are requeued."""
        queue = sorted(self.maximal_matches(min_length))
        while queue and sum(self.pattern_free) >= min_length:
            neg_length, p, t = heapq.heappop(queue)
            for is_unmarked, run in groupby(
                range(-neg_length), lambda offset: self.matches(p + offset, t + offset)
            ):
                offsets = list(run)
                if is_unmarked and len(offsets) == -neg_length:
                    self.pattern_free[p : p + len(offsets)] = self.text_free[
                        t : t + len(offsets)
                    ] = bytes(len(offsets))
                    yield Tile(p, t, len(offsets))
                elif is_unmarked and len(offsets) >= min_length:
                    heapq.heappush(
                        queue, (-len(offsets), p + offsets[0], t + offsets[0])
                    )


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Return matches of at least ``min_match`` tokens that do not overlap in either sequence, chosen longest first.

    Ties are broken by the earliest position in the pattern, then the earliest position in the text.
    """
    tiler, tiles = _GreedyTiler(pattern, text), []
    search_length = max(min(len(pattern), len(text)), min_match)
    while True:
        tiles.extend(tiler.mark(search_length))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)
