"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.llm import queries
from lakegate.llm.personal_data import PII_KINDS, find_entities
from lakegate.llm.pii import sanitise
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "007",
    ".1",
    ".2.3",
    "é",
    "\U0001f600",
    "٣",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 555 0100"]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_entities_equal_leftmost_reference_regex_matches(text):
    assert find_entities(text) == brute_force.find_pii_entities(text)


def test_scans_long_repetitive_input_in_linear_time():
    for text in (
        "a" * 2_000_000,
        "1" * 2_000_000,
        "a@" * 500_000,
        "+1" * 500_000,
        "9" * 10_000 + ".1.1.1",
    ):
        assert find_entities(text) == []


def test_replaces_entities_with_type_placeholders_and_skips_clean_rows(spark):
    expected_redactions = {
        (
            20,
            "\U0001f600 Write to jo@example.org or 10.0.0.256.",
        ): "\U0001f600 Write to [EMAIL] or 10.0.0.256.",
        (None, "From 192.0.2.1, card 4111-1111-1111-1111"): "From [IP], card [CARD]",
        (None, "call +1 192.0.2.17 now"): "call [PHONE] now",
        (21, "word " * 100_000 + "+1 (202) 555-0100"): "word " * 100_000 + "[PHONE]",
    }
    # The context words are frequent in this corpus, so they carry no disclosure risk.
    clean_rows = [
        (30 + i, "Write to or call 10.0.0.256 now, from a word card") for i in range(5)
    ]
    rows = EDGE_CASE_ROWS + clean_rows + list(expected_redactions)
    result_rows = sanitise(make_docs_df(spark, rows)).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), row.sanitised) for row in result_rows
    ]
    assert_rows(
        actual,
        [
            (
                doc_id,
                brute_force.find_pii_entities(text),
                expected_redactions.get((doc_id, text)),
            )
            for doc_id, text in rows
        ],
    )


def test_generalises_or_removes_terms_by_disclosure_risk(spark):
    rows = [
        (1, "the Quorvane of Ilsby wrote from jo@example.org today"),
        (2, "the quorvane, Ilsby: JO@example.org " + "the " * 30 + "QUORVANE"),
        (3, "the road to Ilsby"),
        *((10 + i, "the weather today") for i in range(96)),
    ]
    ilsby_risk = 1 + math.log(2 / 3) / math.log(100 / 2)

    def collect_sanitised(generalise_at: float) -> list[tuple]:
        return (
            sanitise(make_docs_df(spark, rows), generalise_at)
            .dropna()
            .select("doc_id", "sanitised")
            .collect()
        )

    for generalise_at, name in (
        (ilsby_risk - 1e-6, "[NAME]"),
        (ilsby_risk + 1e-6, "Ilsby"),
    ):
        expected = [
            (1, f"the   {name}   [EMAIL] today"),
            (2, f"the , {name}: [EMAIL] " + "the " * 30),
        ]
        assert_rows(collect_sanitised(generalise_at), expected)


def test_removes_identifying_terms_for_single_occurrence_entity(spark):
    rows = [(1, "Quorvane wrote from jo@example.org"), (2, "Ilsby192.0.2.1 wrote")]
    rows += [(10 + i, "they wrote from home") for i in range(20)]
    sanitised_df = (
        sanitise(make_docs_df(spark, rows)).dropna().select("doc_id", "sanitised")
    )
    assert_rows(sanitised_df, [(1, " wrote from [EMAIL]"), (2, "[IP] wrote")])


def test_removes_name_regardless_of_distance_from_email(spark):
    bodies = ["the " * (3 if i < 2 else 200) for i in range(10)]
    rows = [
        (doc_id, f"Quorvane {body}jo@example.org") for doc_id, body in enumerate(bodies)
    ]
    rows += [(10 + i, "the weather") for i in range(90)]
    sanitised_df = (
        sanitise(make_docs_df(spark, rows)).dropna().select("doc_id", "sanitised")
    )
    assert_rows(
        sanitised_df,
        [(doc_id, f" {body}[EMAIL]") for doc_id, body in enumerate(bodies)],
    )


def test_pruned_term_search_matches_all_pairs_scoring(spark):
    rng, texts = random.Random(3), []
    for _ in range(300):
        owners = [int(rng.expovariate(0.05)) for _ in range(rng.randrange(3))]
        words = [f"w{int(rng.expovariate(0.005))}" for _ in range(40)] + [
            f"n{rng.randrange(60)}"
        ]
        emails = [
            f"{prefix}{owner}@example.org"
            for owner in owners
            for prefix in "ab"[: rng.randint(1, 2)]
        ]
        texts.append(
            ([f"n{owner}" for owner in owners if rng.random() < 0.8] + words, emails)
        )
    docs = [*enumerate(texts), *enumerate(texts[:30])]
    term_doc_freq = Counter(term for _, (terms, _) in docs for term in set(terms))
    entity_doc_freq = Counter(
        entity for _, (_, entities) in docs for entity in set(entities)
    )
    cooccurrences = Counter(
        pair
        for _, (terms, entities) in docs
        for pair in product(set(terms), set(entities))
    )

    def is_identifying(term: str, entity: str) -> bool:
        information_content = math.log((len(docs) + 1) / entity_doc_freq[entity])
        return (
            1
            + math.log(cooccurrences[term, entity] / term_doc_freq[term])
            / information_content
            >= 0.85
        )

    expected = [
        (doc_id, "term", *term_match.span())
        for doc_id, (terms, entities) in docs
        for term_match in re.finditer(r"\w+", " ".join(terms))
        if any(is_identifying(term_match[0], entity) for entity in entities)
    ]
    sanitised_df = sanitise(
        make_docs_df(
            spark,
            [
                (doc_id, " ".join(terms + entities))
                for doc_id, (terms, entities) in docs
            ],
        )
    )
    assert expected
    assert_rows(
        sanitised_df.selectExpr("doc_id", "inline(spans)").filter("kind = 'term'"),
        expected,
    )


def test_sample_retains_base_spans_and_clean_documents_have_none(
    spark, sample_dir, sample_rows
):
    results_by_id = {
        row.doc_id: row for row in queries.pii(spark, sample_dir).collect()
    }
    assert len(results_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        row, spans = results_by_id[doc_id], brute_force.find_pii_entities(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in PII_KINDS),
            brute_force.sha256(serialised_spans),
        )
        assert row.spans.split(",term:")[0] == serialised_spans
