"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "shard",
    "row_no",
    "digest",
    "identity",
    "place",
    "n_bytes",
    "keep_id",
    "column_0",
    "a.b",
)

PASSAGE = " ".join(f"word{index}" for index in range(70))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "One"),
    (6, PASSAGE),
    (6, PASSAGE),
    (7, PASSAGE.replace(" ", "\n ")),
    (7, "the same id with another text"),
    (None, PASSAGE + " tail"),
    (None, "no id at all"),
    (None, "no id at all"),
    (None, None),
    (-8, "naïve CAFÉ İstanbul \U0001f600 é \x00 \x1c 漢字かな <|endoftext|>"),
    (2**63 - 1, "x" * 3000),
    (9, "ab " * 900),
]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to check that operators handle column name collisions."""
    docs = make_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions, "doc_id"
    )
    return docs.select(
        lit(None).cast("string").alias("lang"),
        "*",
        *(lit(7).alias(name) for name in CONFLICTING_COLUMNS),
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{rng.randrange(vocab_size)}é"[: rng.choice((5, 6))] for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return an edited copy of ``words``. Each edit deletes a random word or replaces it with one or two tokens."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = [f"edit{rng.randrange(10**6)}"] * rng.randrange(3)
    return words


def generate_overlapping_docs(seed: int, num_docs: int = 60) -> list[tuple]:
    """Generate documents from random words and spans of a few shared sources, giving overlaps of varying length."""
    rng = random.Random(seed)
    sources = [random_words(rng, 300) for _ in range(12)]

    def random_span() -> list[str]:
        start = rng.randrange(250)
        return (
            random_words(rng, rng.randrange(30))
            + rng.choice(sources)[start : start + rng.randrange(5, 110)]
        )

    return [
        (
            100 + n,
            " ".join(word for _ in range(rng.randrange(4)) for word in random_span()),
        )
        for n in range(num_docs)
    ]
