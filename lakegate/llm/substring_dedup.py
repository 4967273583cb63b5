"""Remove repeated word sequences, detected using anchors sampled at the positions of a difference cover.

For any two positions, a difference cover modulo ``v`` guarantees a shift below ``v`` that moves both into the cover.
Two equal windows of ``w`` words therefore always contain an anchor of ``w - v + 1`` words at the same offset, although
only about ``sqrt(v)`` of every ``v`` positions are anchors. The stored shards are processed in three passes:

1. hash the anchors and count them across the corpus;
2. extend each shared anchor to the full windows that contain it and count those, which avoids pairwise comparisons;
3. remove the windows that occur more than once.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakegate.llm.arrays import spans_to_mask, to_list_array, merge_spans, concat_ranges
from lakegate.llm.corpus import select_id_and_text
from lakegate.llm.shards import Shards
from lakegate.llm.tally import REQUESTS_DDL, Tally
from lakegate.llm.words import TokenisedTexts, hash_ngrams
from lakegate.storage.workspace import materialize_as_work_table

_RESULT_DDL = "doc_id long, n_words long, n_removed long, text string"
_BYTES_PER_WORD = 6
_MAX_SEARCH_PERIOD = 31


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose differences give every residue: minimal for short periods, else about 2 * sqrt(period)."""
    if period <= _MAX_SEARCH_PERIOD:
        candidates = (
            (0, *rest)
            for size in range(period)
            for rest in combinations(range(1, period), size)
        )
        return next(
            cover
            for cover in candidates
            if len({(a - b) % period for a in cover for b in cover}) == period
        )
    step = math.isqrt(period)
    return tuple(
        sorted(
            {
                *range(step),
                *(multiple % period for multiple in range(step, period + step, step)),
            }
        )
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-shard functions for the three passes."""

    window: int
    period: int
    tally: Tally

    def anchors(self, words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the anchors. The cover is applied relative to the start of each text."""
        anchor_length = self.window - self.period + 1
        starts = words.window_starts(anchor_length)
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        starts = starts[
            in_cover[(starts - words.offsets[words.owners[starts]]) % self.period]
        ]
        return starts, hash_ngrams(words.hashes(), starts, anchor_length)

    def extensions(
        self, words: TokenisedTexts, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the windows that contain a shared anchor, and two independent hashes of each."""
        anchors, hashes = self.anchors(words)
        shared_anchors = anchors[self.tally.counts(anchor_counts, hashes) > 1]
        text_indices = words.owners[shared_anchors]
        range_starts, range_ends = merge_spans(
            np.maximum(shared_anchors - self.period + 1, words.offsets[text_indices]),
            np.minimum(shared_anchors, words.offsets[text_indices + 1] - self.window)
            + 1,
        )
        starts = concat_ranges(range_starts, np.maximum(range_ends - range_starts, 0))
        return starts, *(
            hash_ngrams(words.hashes(seed), starts, self.window) for seed in (0, 1)
        )

    def ask_anchors(self, shard: pa.Table) -> pa.Table:
        return self.tally.ask(shard, self.anchors(TokenisedTexts(shard["text"]))[1])

    def ask_windows(self, shard: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        return self.tally.ask(
            shard, *self.extensions(TokenisedTexts(shard["text"]), anchor_counts)[1:]
        )

    def cut(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = TokenisedTexts(shard["text"])
        starts, *hashes = self.extensions(
            words, responses.filter(pc.field("of_anchors"))
        )
        repeat_starts = starts[
            self.tally.counts(responses.filter(~pc.field("of_anchors")), *hashes) > 1
        ]
        is_removed = spans_to_mask(
            len(words.codes), repeat_starts, repeat_starts + self.window
        )
        n_removed = words.per_text(is_removed)
        remaining_words = to_list_array(
            words.vocabulary.take(words.codes[~is_removed]), words.lengths - n_removed
        )
        columns = [
            shard["doc_id"],
            words.lengths,
            n_removed,
            pc.binary_join(remaining_words, " "),
        ]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_words(
    docs: DataFrame, window: int = 35, period: int = 21, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position, in any text.

    Returns per row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces.
    Words are split on ASCII whitespace and compared exactly. Repeats are detected on the original input, and all
    occurrences are removed. A longer ``period`` gives fewer but shorter anchors and the same result. Windows are
    compared by hashes of more than 96 bits.

    Null and empty texts have no words. Ids are only passed through, so they may be null or duplicated; a duplicate row
    counts as another occurrence of its text. A text longer than ``shard_bytes`` forms its own shard.
    """
    if window < 1 or period < 1:
        raise ValueError("window and period must be positive")
    shards = Shards.store(select_id_and_text(docs), shard_bytes)
    tally = Tally.for_corpus(shards, _BYTES_PER_WORD)
    search = _RepeatSearch(window, min(period, window), tally)
    anchor_counts = materialize_as_work_table(
        tally.answer(shards.map(search.ask_anchors, REQUESTS_DDL))
    )
    window_counts = tally.answer(
        shards.map_with(anchor_counts, search.ask_windows, REQUESTS_DDL)
    )
    responses = anchor_counts.withColumn("of_anchors", lit(True)).unionByName(
        window_counts.withColumn("of_anchors", lit(False))
    )
    return shards.map_with(responses, search.cut, _RESULT_DDL)
