"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def repeated_masks(sequences: Sequence[Sequence], length: int) -> list[list[bool]]:
    """Return a mask per sequence, marking elements in any window that occurs more than once across all sequences."""
    window_counts = Counter(
        seq[start : start + length]
        for seq in sequences
        for start in range(len(seq) - length + 1)
    )
    masks = [[False] * len(seq) for seq in sequences]
    for seq, mask in zip(sequences, masks):
        for start in range(len(seq) - length + 1):
            if window_counts[seq[start : start + length]] > 1:
                mask[start : start + length] = [True] * length
    return masks


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def connected_components(sets: Sequence[set], threshold: Fraction) -> list[int]:
    """Label each set with its component's lowest index, linking overlapping sets with Jaccard >= ``threshold``."""
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        intersection_size = len(sets[a] & sets[b]) if labels[a] != labels[b] else 0
        if (
            intersection_size
            and Fraction(intersection_size, len(sets[a] | sets[b])) >= threshold
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def near_duplicate_groups(
    rows: Sequence[tuple], shingle_size: int, threshold: float
) -> list[tuple]:
    sets = [shingles(text, shingle_size) for _, text in rows]
    labels = connected_components(sets, Fraction(str(threshold)))
    members = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        members[label].append(doc_id)
    return [
        (doc_id, len(ngrams), min_doc_id(members[label]))
        for (doc_id, _), ngrams, label in zip(rows, sets, labels)
    ]


def exact_duplicate_groups(rows: Sequence[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            index == ids.index(min_doc_id(ids)),
            sha256(text),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


def tiles(
    pattern: Sequence, text: Sequence, min_match: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling: take the longest match of unmarked tokens until none reaches ``min_match``."""
    pattern, text, matches = list(pattern), list(text), []

    def match_length(p: int, t: int) -> int:
        pairs = list(zip(pattern[p:], text[t : t + len(pattern)]))
        return next(
            (offset for offset, (a, b) in enumerate(pairs) if a is None or a != b),
            len(pairs),
        )

    while True:
        starts = [
            (p, t) for p, a in enumerate(pattern) for t, b in enumerate(text) if a == b
        ]
        neg_length, p, t = min(
            ((-match_length(p, t), p, t) for p, t in starts), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return matches
        matches.append((p, t, -neg_length))
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length


def find_pii_entities(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        return (
            sum(reversed_digits[::2])
            + sum(2 * d - 9 * (d > 4) for d in reversed_digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
