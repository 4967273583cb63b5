"""Heuristic labelling functions for text quality, and a label model that infers their accuracy from their agreement."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakegate.llm.arrays import run_start_mask
from lakegate.llm.words import TokenisedTexts

JUNK, ABSTAIN, CLEAN = -1, 0, 1

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
the of and to in a is that it for as with was on be by at this are from or an not
der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
de la le et les un une du en est que qui dans pour pas au sur par
el y los del se las por con no su para al lo una es
""".split()

_PAIR_ACCURACY = 0.95
_PUNCTUATION = ".,;:!?'\"()[]-«»“”‘’¿¡…"


class LabellingFunction(NamedTuple):
    """Inclusive ``clean`` and ``junk`` voting thresholds for one ``QualitySignals`` measure. Abstains between them."""

    measure: str
    clean: float
    junk: float
    min_words: int = 0


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", clean=0.1, junk=0.25),
    LabellingFunction("capitals", clean=0.2, junk=0.5, min_words=3),
    LabellingFunction("stop_words", clean=0.1, junk=0.03, min_words=20),
    LabellingFunction("sentence_ends", clean=0.025, junk=0.01, min_words=50),
    LabellingFunction("stutters", clean=0.1, junk=0.3, min_words=5),
    LabellingFunction("repeats", clean=0.35, junk=0.5, min_words=10),
    LabellingFunction("top_word", clean=0.18, junk=0.3, min_words=20),
    LabellingFunction("lengths", clean=20, junk=0),
)


class QualitySignals(TokenisedTexts):
    """Tokenised texts with the word-level quality signals used by labelling functions and feature extraction."""

    @cached_property
    def bare(self) -> pa.Array:
        """The vocabulary with leading and trailing punctuation stripped."""
        return pc.utf8_trim(self.vocabulary, _PUNCTUATION)

    @cached_property
    def odd(self) -> np.ndarray:
        """Mask of vocabulary words with anything other than letters, digits, inner hyphens and ordinary punctuation."""
        word_pattern = r"""^["'(\[«“‘¿¡]?[\pL\pM\pN]+(?:[-'’.,][\pL\pM\pN]+)*["')\]»”’]?[.,;:!?…]?["')\]»”’]?$"""
        return ~np.asarray(pc.match_substring_regex(self.vocabulary, word_pattern))

    @cached_property
    def echoes(self) -> np.ndarray:
        """Mask of words that duplicate the previous word in the same text."""
        return ~run_start_mask(self.codes, self.owners)

    @cached_property
    def repeats(self) -> np.ndarray:
        """Mask of words that start a bigram seen earlier in the same text."""
        starts = self.window_starts(2)
        bigrams = self.codes[starts].astype(np.int64) << 32 | self.codes[starts + 1]
        order = np.argsort(bigrams, kind="stable")
        is_repeated = np.zeros(len(self.codes), bool)
        is_repeated[starts[order]] = ~run_start_mask(
            bigrams[order], self.owners[starts[order]]
        )
        return is_repeated

    def measures(self) -> dict[str, np.ndarray]:
        keys = np.sort(self.owners.astype(np.int64) << 32 | self.codes)
        run_starts = np.flatnonzero(run_start_mask(keys))
        top_word_counts = np.zeros(len(self.lengths), np.int64)
        np.maximum.at(
            top_word_counts,
            keys[run_starts] >> 32,
            np.diff(run_starts, append=len(keys)),
        )
        vocab_masks = {
            "symbols": self.odd,
            "capitals": pc.utf8_is_upper(self.vocabulary),
            "stop_words": np.asarray(
                pc.is_in(pc.utf8_lower(self.bare), pa.array(STOP_WORDS))
            )
            & ~self.odd,
            "sentence_ends": np.asarray(
                pc.match_substring_regex(self.vocabulary, "[.!?…]$")
            )
            & ~self.odd,
        }
        counts = {
            name: self.per_text(np.asarray(mask)[self.codes])
            for name, mask in vocab_masks.items()
        }
        counts["stutters"], counts["repeats"] = self.per_text(
            self.echoes
        ), self.per_text(self.repeats | self.echoes)
        counts["top_word"] = top_word_counts
        return {
            name: count / np.maximum(self.lengths, 1) for name, count in counts.items()
        } | {"lengths": self.lengths}

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per labelling function."""
        measures, columns = self.measures(), []
        for name, clean_threshold, junk_threshold, min_words in LABELLING_FUNCTIONS:
            score = (measures[name] - junk_threshold) / (
                clean_threshold - junk_threshold
            )
            vote = np.select([score >= 1, score <= 0], [CLEAN, JUNK], ABSTAIN)
            columns.append(np.where(self.lengths >= min_words, vote, ABSTAIN))
        return np.stack(columns, axis=1).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model (1979), which assumes labelling functions are independent given a text's true class.

    Different kinds of junk trigger different functions, and a single junk class would fit only the most common kind.
    The model therefore has a clean class (index 0) plus one junk class per pair of functions, on which both agree.
    ``shares`` holds the class priors, and ``alarms`` holds P(junk vote | class, not abstaining) for each function.
    """

    shares: np.ndarray
    alarms: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Accuracy of each labelling function, excluding abstentions: row 0 for clean texts, row 1 for all junk."""
        return np.array(
            [
                1 - self.alarms[0],
                np.average(self.alarms[1:], axis=0, weights=self.shares[1:]),
            ]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the clean class for each row of votes."""
        return self._memberships(votes)[:, 0]

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        log_likelihood = (votes == JUNK) @ np.log(self.alarms.T) + (
            votes == CLEAN
        ) @ np.log(1 - self.alarms.T)
        joint = self.shares * np.exp(log_likelihood)
        return joint / joint.sum(axis=1, keepdims=True)

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over distinct vote patterns, weighted by ``counts``.

        Each junk class requires two labelling functions to agree, so a lone junk vote lowers that function's
        estimated accuracy instead. This also prevents a junk-free corpus from being split into clean and junk.
        """
        lf_indices = range(votes.shape[1])
        pair_mask = np.array(
            [np.isin(lf_indices, pair) for pair in [(), *combinations(lf_indices, 2)]]
        )
        # Smooth with one pseudo-observation per class at these rates to keep estimates away from 0 and 1.
        prior = np.where(pair_mask, _PAIR_ACCURACY, 0.25)
        prior[0] = 1 - _PAIR_ACCURACY
        model = cls(
            np.array([1.0] + [1 / (len(pair_mask) - 1)] * (len(pair_mask) - 1)) / 2,
            prior,
        )
        initial_class_priors = model.shares
        for _ in range(max_iterations):
            expected_counts = counts * model._memberships(votes).T
            junk_rates = (expected_counts @ (votes == JUNK) + prior) / (
                expected_counts @ (votes != ABSTAIN) + 1
            )
            class_priors = (expected_counts.sum(axis=1) + initial_class_priors) / (
                counts.sum() + 1
            )
            model, previous_model = (
                cls(class_priors, np.maximum(junk_rates, pair_mask * _PAIR_ACCURACY)),
                model,
            )
            if np.allclose(
                model.accuracies, previous_model.accuracies, rtol=0, atol=1e-6
            ):
                break
        return model
