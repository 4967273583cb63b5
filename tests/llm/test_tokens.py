"""Test token counting and sequence packing against reference tokenizers run on unchunked text."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.llm import queries
from lakegate.llm.encoders import CachedWordEncoder, load_encoder
from lakegate.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from lakegate.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, generate_overlapping_docs
from tests.support import assert_rows

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
TEXT_FRAGMENTS = [
    "a",
    "Zb",
    "7",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "'s",
    "'",
    "́",
    "Σ",
    "İ",
]
TEXT_FRAGMENTS += ["漢", "\U0001f600", "<|endoftext|>", "<|", "</s>", "▁", ".", "\x00"]
LONG_ROWS = [(20, "Many words, and more.\n" * 30_000), (21, "漢字" * 20_000)]


def load_reference_encoder(path):
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    return load_reference_encoder(tokenizer_dir / TOKENIZER_FILES[0])


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_at_safe_boundaries_preserves_tokens(tokenizer_dir, name):
    reference_encode = load_reference_encoder(tokenizer_dir / name)
    encoder = load_encoder(str(tokenizer_dir / name))
    assert len(list(encoder._cut(b"a b c", 1))) == 3

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        column = pa.array(texts, pa.string())
        assert encoder.ids(column, 1).to_pylist() == [
            reference_encode(text) for text in texts
        ]
        assert encoder.lengths(column, 1).tolist() == [
            len(reference_encode(text)) for text in texts
        ]

    assert_matches_reference()


def test_word_cache_is_bounded_and_eviction_preserves_tokens(encode):
    encoder = CachedWordEncoder(lambda texts: list(map(encode, texts)), capacity=50)
    for _, text in generate_overlapping_docs(1, 20):
        assert encoder.ids(pa.array([text])).to_pylist() == [encode(text)]
        assert len(encoder._words) <= 50 + len(text.split())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_and_long_rows(spark, tokenizer_dir, name):
    reference_encode = load_reference_encoder(tokenizer_dir / name)
    expected_counts = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS + LONG_ROWS
    ]
    counts_df = count_tokens(
        make_docs_df(spark, EDGE_CASE_ROWS + LONG_ROWS), str(tokenizer_dir / name)
    )
    assert_rows(counts_df, [(*row, row[2] > 2048) for row in expected_counts])


def test_document_at_token_limit_is_not_flagged(spark):
    counts_df = count_tokens(make_docs_df(spark, [(1, "a " * 2048), (2, "a " * 2049)]))
    assert_rows(counts_df, [(1, 4096, 2048, False), (2, 4098, 2049, True)])


def test_counts_sample_tokens_without_shuffle(spark, sample_dir, sample_rows, encode):
    counts_df = count_tokens(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert_rows(counts_df, queries.token_counts(spark, sample_dir))
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(encode(text))) for doc_id, text in sample_rows],
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_packer_selects_fill_level_with_minimum_sum_of_squares():
    rng, packer, fill_levels = random.Random(3), SumOfSquaresPacker(12), []

    def simulate_placement(level: int, length: int) -> list[int]:
        remaining_levels = list(fill_levels)
        if level:
            remaining_levels.remove(level)
        return remaining_levels + [level + length] * (level + length < 12)

    for _ in range(2000):
        length = rng.choice((2, 3, 5, 7, 8, 11, 12))
        candidates = sorted(
            {0, *(level for level in fill_levels if level + length <= 12)}, reverse=True
        )
        best_level = min(
            candidates,
            key=lambda level: sum(
                n * n for n in Counter(simulate_placement(level, length)).values()
            ),
        )
        assert packer.best_level(length) == best_level
        assert len(packer.place(Piece(0, 0, length, bytes(4 * length)))) == (
            best_level + length == 12
        )
        fill_levels = simulate_placement(best_level, length)


@pytest.mark.parametrize("capacity, max_gap", [(2048, 32), (64, 0), (64, 64), (1, 0)])
def test_packing_preserves_all_document_tokens(spark, encode, capacity, max_gap):
    rows = EDGE_CASE_ROWS + generate_overlapping_docs(2) + LONG_ROWS[: capacity > 1]
    pieces = pack_documents(
        make_docs_df(spark, rows), capacity=capacity, max_gap=max_gap
    ).collect()

    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        token_ids = [*encode(text or ""), 1]
        expected.update(
            (doc_id, len(token_ids), pos, token) for pos, token in enumerate(token_ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_ids = struct.unpack(f"<{piece.length}I", piece.token_ids)
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token)
            for pos, token in enumerate(token_ids, piece.start)
        )
        assert piece.length > 0 and piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    assert sum(length < capacity - max_gap for length in sequence_lengths.values()) <= 3
    if max_gap == capacity:
        assert all(piece.start % capacity == 0 for piece in pieces)


def test_packs_sample_with_under_one_percent_padding(
    spark, sample_dir, sample_rows, encode
):
    tokens_by_doc = {doc_id: [*encode(text), 1] for doc_id, text in sample_rows}
    pieces = queries.packing(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(
                tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})


def test_packing_is_deterministic_on_retry_with_reordered_rows(spark):
    rows = generate_overlapping_docs(4)
    assert_rows(
        *(
            pack_documents(make_docs_df(spark, ordered_rows), capacity=256)
            for ordered_rows in (rows, rows[::-1])
        )
    )


@pytest.mark.parametrize("text, padding", [("a a a", 0), ("a a a a", 11)])
def test_pads_sequences_unless_length_is_power_of_two(spark, encode, text, padding):
    (sequence,) = assemble_sequences(
        pack_documents(make_docs_df(spark, [(1, text)]), capacity=16), 16, pad_id=9
    ).collect()
    assert (sequence.offsets, sequence.token_ids) == (
        [0],
        token_ids_to_bytes([*encode(text), 1, *[9] * padding]),
    )
