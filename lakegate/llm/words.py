"""Tokenise batches of texts into flat word arrays and hash their n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakegate.llm.arrays import lengths_to_offsets, concat_ranges, mix64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words, in order, and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = np.asarray(pc.binary_length(words)) > 0
    return words.filter(non_empty), np.diff(
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(np.asarray(parts.value_lengths()))
        ]
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, marks and digits with spaces, preserving character offsets."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]", " "))


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine ``length`` consecutive word hashes from each start position into a 64-bit n-gram hash."""
    result = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        result = mix64(result + hashes[offset:][starts])
    return result


class TokenisedTexts:
    """Flattened, dictionary-encoded words. Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words, self.lengths = split_words(
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
        encoded = words.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = np.asarray(encoded.indices)
        self.offsets = lengths_to_offsets(self.lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            (xxhash.xxh3_64_intdigest(word, seed) for word in word_bytes),
            np.uint64,
            len(word_bytes),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return self.vocabulary_hashes(seed)[self.codes]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all windows of ``length`` words that do not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.lengths - length + 1, 0)
        )

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``positions`` is an index array or a boolean mask."""
        return np.bincount(self.owners[positions], minlength=len(self.lengths))
