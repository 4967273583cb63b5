"""Score document quality using weak supervision, following Ratner et al., "Data Programming" (2016).

Heuristic labelling functions vote on each document, and expectation-maximisation over the vote pattern counts
estimates their accuracies (see ``weak_labels``). The posterior labels then train a linear classifier on hashed
features, which can also score documents where the labelling functions abstain or disagree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from lakegate.llm.arrays import (
    BATCH_BYTES,
    split_balanced_ranges,
    rebatch_by_text_bytes,
    flatten_lists,
    to_list_array,
    mix64,
)
from lakegate.llm.corpus import prepare_worker_input, ship_package, text_or_empty
from lakegate.llm.weak_labels import LABELLING_FUNCTIONS, LabelModel, QualitySignals

FEATURE_BITS = 16
MAX_TRAINING_ROWS = 12_000
NUM_TRAINERS = 6

_EPOCHS = 80
_LEARNING_RATE = 0.2
_L2_PENALTY = 1e-5
_SAMPLING_BUCKETS = 1 << 40


def _extract_features(signals: QualitySignals) -> Iterator[np.ndarray]:
    """Yield three hashed features per word: the unigram, the word-shape bigram and the repetition flags."""
    words = signals.vocabulary
    last_byte = np.frombuffer(
        pc.binary_slice(words.cast(pa.binary()), -1).buffers()[2] or b"", np.uint8
    )[: len(words)]
    ends_in_punct = np.array(
        [code < 128 and not chr(code).isalnum() for code in range(256)]
    )[last_byte]
    flags = (
        signals.odd,
        pc.utf8_is_upper(words),
        pc.utf8_is_title(words),
        pc.utf8_is_alpha(signals.bare),
    )
    flag_bits = sum(
        np.asarray(flag).astype(np.uint64) << np.uint64(bit)
        for bit, flag in enumerate(flags)
    )
    shapes = (1 << 12 | flag_bits << 8 | last_byte * ends_in_punct)[signals.codes]
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[signals.offsets[:-1][signals.lengths > 0]] = 0
    repetition_flags = (
        (shapes >> 8 & 3) << 2 | signals.echoes.astype(np.uint64) << 1 | signals.repeats
    )
    for values in (signals.hashes(), prev_shapes << 13 | shapes, repetition_flags):
        yield (mix64(mix64(values + 1)) >> (64 - FEATURE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """A label model and a linear classifier that averages feature ``weights`` over the words of a text."""

    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for texts with no words."""
        signals = QualitySignals(texts)
        word_scores = sum(
            self.weights[feature] for feature in _extract_features(signals)
        )
        logits = np.bincount(signals.owners, word_scores, len(texts)) / np.maximum(
            signals.lengths, 1
        )
        return np.where(signals.lengths > 0, 1 / (1 + np.exp(-logits)), 0.0)

    def score(self, text: Column) -> Column:
        """Apply ``scores`` to a text column using an Arrow UDF."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            batch_ranges = split_balanced_ranges(pc.binary_length(texts), BATCH_BYTES)
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(self.scores(texts[start:end]) for start, end in batch_ranges),
                    ]
                )
            )

        return score(text)


def _count_vote_patterns(texts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus's distinct vote patterns (at most ``3 ** len(LABELLING_FUNCTIONS)``) and their counts."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            votes, counts = np.unique(
                QualitySignals(batch["text"]).votes(), axis=0, return_counts=True
            )
            yield pa.record_batch(
                {"votes": pa.array(list(votes), pa.list_(pa.int8())), "rows": counts}
            )

    patterns = sorted(
        texts_df.mapInArrow(count_patterns, "votes array<byte>, rows long")
        .groupBy("votes")
        .sum("rows")
        .collect()
    )
    votes = np.array([votes for votes, _ in patterns], np.int8).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    return votes, np.array([n_rows for _, n_rows in patterns], np.int64)


def _sample_training_examples(
    texts_df: DataFrame, label_model: LabelModel, n_rows: int, max_rows: int
) -> DataFrame:
    """Hash-sample up to ``max_rows`` distinct texts, shard them by trainer, and compute features and soft labels."""
    hash_bucket = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
    sampled_df = texts_df.filter(
        hash_bucket < _SAMPLING_BUCKETS * max_rows // max(n_rows, max_rows)
    ).distinct()
    sharded_df = sampled_df.select(
        "text",
        hash_bucket.alias("draw"),
        (hash_bucket % min(NUM_TRAINERS, max_rows)).alias("trainer"),
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            signals = QualitySignals(batch["text"])
            row_prefixes = signals.owners.astype(np.int64) << FEATURE_BITS
            keys, counts = np.unique(
                [row_prefixes | feature for feature in _extract_features(signals)],
                return_counts=True,
            )
            row_indices = keys >> FEATURE_BITS
            sizes = np.bincount(row_indices, minlength=len(batch))
            yield (
                batch.drop_columns("text")
                .append_column(
                    "label", pa.array(label_model.posterior(signals.votes()))
                )
                .append_column(
                    "features",
                    to_list_array((keys % (1 << FEATURE_BITS)).astype(np.int32), sizes),
                )
                .append_column(
                    "shares",
                    to_list_array(
                        (counts / signals.lengths[row_indices]).astype(np.float32),
                        sizes,
                    ),
                )
            )

    examples_df = sharded_df.mapInArrow(
        build_examples,
        "draw long, trainer long, label double, features array<int>, shares array<float>",
    )
    row_number = F.row_number().over(Window.partitionBy("trainer").orderBy("draw"))
    return examples_df.withColumn("place", row_number).filter(
        col("place") <= max(max_rows // NUM_TRAINERS, 1)
    )


def _train(examples: pa.Table) -> pa.Table:
    """Fit logistic regression on soft labels using full-batch Adam."""
    examples = examples.sort_by("place")
    labels, (features, sizes) = np.asarray(examples["label"]), flatten_lists(
        examples["features"]
    )
    row_indices = np.repeat(np.arange(len(labels)), sizes)
    frequencies = flatten_lists(examples["shares"])[0].astype(np.float64)
    features = features.astype(np.int64)
    weights, first_moment, second_moment = np.zeros((3, 1 << FEATURE_BITS))
    for epoch in range(1, _EPOCHS + 1):
        errors = (
            1
            / (
                1
                + np.exp(
                    -np.bincount(
                        row_indices, weights[features] * frequencies, len(labels)
                    )
                )
            )
            - labels
        )
        gradient = (
            np.bincount(features, errors[row_indices] * frequencies, len(weights))
            / len(labels)
            + _L2_PENALTY * weights
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.8**epoch)
            / (np.sqrt(second_moment / (1 - 0.95**epoch)) + 1e-4)
        )
    return pa.table({"rows": [len(labels)], "weights": [weights.tobytes()]})


def fit_quality_model(
    docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit the label model on all rows, and the classifier on a sample of at most ``max_training_rows`` distinct texts.

    Each of ``NUM_TRAINERS`` tasks trains on one shard of the sample, and the weights are averaged (Mann et al., 2009).
    """
    texts_df = prepare_worker_input(docs).select("text")
    votes, counts = _count_vote_patterns(texts_df)
    label_model = LabelModel.fit(votes, counts)
    examples_df = _sample_training_examples(
        texts_df, label_model, int(counts.sum()), max_training_rows
    )
    shard_models = sorted(
        examples_df.groupBy("trainer")
        .applyInArrow(_train, "rows long, weights binary")
        .collect()
    )
    weighted_sum = sum(
        (n_rows * np.frombuffer(weights) for n_rows, weights in shard_models),
        np.zeros(1 << FEATURE_BITS),
    )
    return QualityModel(
        label_model, weighted_sum / max(sum(n_rows for n_rows, _ in shard_models), 1)
    )


def score_quality(
    docs: DataFrame, threshold: float = 0.5, model: QualityModel | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``quality_score`` and ``keep`` flag (true if the score is at least ``threshold``).

    If no ``model`` is given, one is fitted on ``docs``. Null, empty and blank texts score 0. Each row is scored
    independently on its full text, so rows with null ids and duplicate rows are preserved.
    """
    model = model or fit_quality_model(docs)
    scored_df = prepare_worker_input(docs).select(
        "doc_id", model.score(col("text")).alias("quality_score")
    )
    return scored_df.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, threshold: float = 0.5, model: QualityModel | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` would keep, with all columns unchanged. The filter needs no shuffle."""
    ship_package(docs.sparkSession)
    return docs.filter(
        (model or fit_quality_model(docs)).score(text_or_empty(docs)) >= threshold
    )
