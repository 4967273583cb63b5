"""A common interface to public tokenizers that takes Arrow arrays and uses bounded memory."""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from lakegate.llm.arrays import split_balanced_ranges, to_list_array, lengths_to_offsets
from lakegate.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEGMENT_BYTES = 16 << 10
ENCODE_BYTES = 6 << 20
# Leaves room for a batch's new words below 2 ** 20 entries, where Arrow's hash table would quadruple in size.
WORD_CACHE_SIZE = 900_000

# Limit the input per call: the tokenizer libraries need a few hundred bytes of memory per token.
_CALL_BYTES = 128 << 10
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A single space between two ASCII letters or digits: no token or normalisation rule crosses it.
_SAFE_BOUNDARY = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
# The pre-tokenizer pattern of vocabularies that use end-of-word markers and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def get_default_tokenizer_path() -> str:
    """Return the path of the default vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


class Encoder:
    """Encodes texts in batches of similar byte size, after splitting long texts at safe boundaries.

    ``dropped_at_cut`` is 0 if the space at a split point belongs to the next token, 1 if the tokenizer adds its own
    prefix space to each text, and None if no split is known to be safe, in which case texts are encoded whole.
    """

    def __init__(self, encode_batch, dropped_at_cut: int | None):
        self._encode_batch = encode_batch
        self._dropped_at_cut = dropped_at_cut

    def lengths(
        self, texts: pa.Array, segment_bytes: int = SEGMENT_BYTES
    ) -> np.ndarray:
        """Return the token count of each text."""
        segments, segment_counts = self._segments(texts, segment_bytes)
        token_counts = [
            self._batch_lengths(batch)
            for batch in self._batches(segments, ENCODE_BYTES)
        ]
        return _segment_sums(
            np.concatenate([np.zeros(0, np.int64), *token_counts]), segment_counts
        )

    def ids(self, texts: pa.Array, segment_bytes: int = SEGMENT_BYTES) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, segment_counts = self._segments(texts, segment_bytes)
        ids = pa.concat_arrays(
            [
                pa.array([], _TOKEN_IDS_TYPE),
                *map(self._batch_ids, self._batches(segments, ENCODE_BYTES)),
            ]
        )
        return to_list_array(
            ids.flatten(),
            _segment_sums(np.asarray(ids.value_lengths()), segment_counts),
        )

    def _batch_ids(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [
            pa.array(self._encode_batch(chunk.to_pylist()), _TOKEN_IDS_TYPE)
            for chunk in self._batches(texts, _CALL_BYTES)
        ]
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *id_chunks])

    def _batch_lengths(self, texts: pa.Array) -> np.ndarray:
        return np.asarray(self._batch_ids(texts).value_lengths())

    @staticmethod
    def _batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
        return (
            texts[start:end]
            for start, end in split_balanced_ranges(
                pc.binary_length(texts), batch_bytes
            )
        )

    def _segments(
        self, texts: pa.Array, segment_bytes: int
    ) -> tuple[pa.Array, np.ndarray]:
        split_texts = [
            list(self._cut(text, segment_bytes))
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        segments = pa.array(
            [segment for parts in split_texts for segment in parts], pa.binary()
        ).view(pa.string())
        return segments, np.array([len(parts) for parts in split_texts], np.int64)

    def _cut(self, text: bytes, segment_bytes: int) -> Iterator[bytes]:
        start = 0
        while self._dropped_at_cut is not None and (
            boundary := _SAFE_BOUNDARY.search(text, start + segment_bytes)
        ):
            yield text[start : boundary.start()]
            start = boundary.start() + self._dropped_at_cut
        yield text[start:]


class CachedWordEncoder(Encoder):
    """Encodes each distinct word once, for tokenizers that drop whitespace and so can be split at every word.

    Up to ``capacity`` words are cached between batches. On overflow the newest entries are evicted, down to three
    quarters of ``capacity``, since common words tend to appear early in a corpus.
    """

    def __init__(self, encode_batch, capacity: int = WORD_CACHE_SIZE):
        super().__init__(encode_batch, dropped_at_cut=0)
        self.capacity = capacity
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, and return each word's cache index and each text's word count."""
        n_cached = (
            len(self._words)
            if len(self._words) <= self.capacity
            else self.capacity * 3 // 4
        )
        words, word_counts = split_words(texts)
        encoded = pa.concat_arrays([self._words[:n_cached], words]).dictionary_encode()
        new_ids = super()._batch_ids(encoded.dictionary[n_cached:])
        self._words, self._word_ids = encoded.dictionary, pa.concat_arrays(
            [self._word_ids[:n_cached], new_ids]
        )
        pa.default_memory_pool().release_unused()
        return np.asarray(encoded.indices[n_cached:]), word_counts

    def _batch_lengths(self, texts: pa.Array) -> np.ndarray:
        cache_indices, word_counts = self._look_up(texts)
        return _segment_sums(
            np.asarray(self._word_ids.value_lengths())[cache_indices], word_counts
        )

    def _batch_ids(self, texts: pa.Array) -> pa.ListArray:
        cache_indices, word_counts = self._look_up(texts)
        ids = self._word_ids.take(cache_indices)
        return to_list_array(
            ids.flatten(), _segment_sums(np.asarray(ids.value_lengths()), word_counts)
        )


def _get_component_steps(component, steps_key: str) -> list[dict]:
    """Return the settings of a normalizer or pre-tokenizer as a list of steps."""
    settings = (
        json.loads(component.__getstate__())
        if component is not None
        else {steps_key: []}
    )
    return settings.get(steps_key, [settings])


def _load_json_encoder(path: str) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    normalises_locally = all(
        step["type"] in ("NFC", "NFD", "Lowercase")
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in _get_component_steps(tokenizer.normalizer, "normalizers")
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if normalises_locally and not any(
        token.rstrip or re.search(r"\s", token.content) for token in added_tokens
    ):
        first_step = next(
            iter(_get_component_steps(tokenizer.pre_tokenizer, "pretokenizers")), {}
        )
        if (
            first_step.get("pattern") == {"Regex": _WORD_PATTERN}
            and first_step["invert"]
            and first_step["behavior"] == "Removed"
        ):
            return CachedWordEncoder(encode_batch)
        if first_step.get("type") == "ByteLevel" and first_step["use_regex"]:
            return Encoder(encode_batch, dropped_at_cut=0)
    return Encoder(encode_batch, dropped_at_cut=None)


def _load_sentencepiece_encoder(path: str) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spans_words = any(
        re.search("[^▁]▁", model.id_to_piece(piece_id))
        for piece_id in range(model.vocab_size())
    )
    adds_prefix_space = model.normalize("a b") == model.normalize(
        "a"
    ) + model.normalize("b")
    return Encoder(
        lambda texts: model.encode(texts, num_threads=1),
        1 if adds_prefix_space and not spans_words else None,
    )


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """Load an encoder from a ``.json`` (tokenizers) or ``.model`` (SentencePiece) file, cached per worker."""
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        _load_sentencepiece_encoder(path)
        if path.endswith(".model")
        else _load_json_encoder(path)
    )
