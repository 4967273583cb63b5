"""Redact PII entities and the terms that could re-identify them after masking.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016). An
entity ``c`` has information content ``IC(c) = -log p(c)``, of which a term ``t`` in the same document discloses
``PMI(c; t) = log p(c | t) / p(c)``. Probabilities are estimated from document frequencies in the input corpus. The
*disclosure risk* ``PMI / IC`` is 1 for a term that only occurs with the entity, and about 0 for one in every document.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    log,
    map_from_entries,
    struct,
    xxhash64,
)

from lakegate.llm.arrays import rebatch_by_text_bytes, run_start_mask
from lakegate.llm.corpus import prepare_worker_input, row_key, deterministic_salt
from lakegate.llm.personal_data import Span, normalise_entity, find_entities
from lakegate.llm.words import TokenisedTexts, normalise_texts
from lakegate.operators.skew import salted_join
from lakegate.storage.workspace import materialize_as_work_table

TERM_KIND = "term"

_TERM_PATTERN = re.compile(r"[^ ]+")
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_HASHES_TYPE = pa.list_(pa.int64())
_SPANS_DDL = "spans array<struct<kind: string, start: long, end: long>>"


def _hash_word(name: str) -> int:
    """Hash a word the same way as ``TokenisedTexts``, returning a signed integer."""
    return int.from_bytes(xxhash.xxh3_64_digest(name.encode()), signed=True)


def _mask_entities(normalised: str, entities: list[Span]) -> str:
    """Replace entities in normalised text with spaces, so their tokens are not treated as terms."""
    parts, cursor = [], 0
    for _, start, end in sorted(entities, key=lambda span: span.start):
        parts += [normalised[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join(parts) + normalised[cursor:]


def _hash_entities_and_terms(
    text: str, normalised: str, entities: list[Span]
) -> tuple[list[int], list[int]]:
    """Return the sorted hashes of a text's distinct entities and of its distinct terms."""
    entity_keys = {normalise_entity(text, span) for span in entities}
    terms = set(_TERM_PATTERN.findall(_mask_entities(normalised, entities)))
    return sorted(map(_hash_word, entity_keys)), sorted(map(_hash_word, terms))


def _detect_entities(texts_df: DataFrame) -> DataFrame:
    """Detect each row's ``entities`` and their ``spans``. ``text`` and ``terms`` are only set for rows with PII."""

    def detect_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            spans = [find_entities(text) for text in batch["text"].to_pylist()]
            pii_texts = pa.array(
                [
                    text.as_py() if row_spans else None
                    for text, row_spans in zip(batch["text"], spans)
                ],
                pa.string(),
            )
            rows = zip(
                pii_texts.to_pylist(), normalise_texts(pii_texts).to_pylist(), spans
            )
            row_hashes = [
                (
                    _hash_entities_and_terms(text, normalised, row_spans)
                    if row_spans
                    else ([], [])
                )
                for text, normalised, row_spans in rows
            ]
            entities, terms = (
                pa.array(hashes, _HASHES_TYPE) for hashes in zip(*row_hashes)
            )
            columns = [
                batch["doc_id"],
                pii_texts,
                pa.array(spans, _SPANS_TYPE),
                entities,
                terms,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text", "spans", "entities", "terms"]
            )

    return texts_df.mapInArrow(
        detect_in_partition,
        f"doc_id long, text string, {_SPANS_DDL}, entities array<long>, terms array<long>",
    )


def _compute_document_frequencies(texts_df: DataFrame) -> DataFrame:
    """Count the rows containing each ``term``, pre-aggregating each batch before the shuffle."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            tokenised = TokenisedTexts(normalise_texts(batch["text"]))
            term_doc_pairs = np.sort(
                tokenised.codes.astype(np.int64) << 32 | tokenised.owners
            )
            doc_counts = np.bincount(
                term_doc_pairs[run_start_mask(term_doc_pairs)] >> 32
            )
            yield pa.record_batch(
                {
                    "term": tokenised.vocabulary_hashes().view(np.int64),
                    "rows": doc_counts,
                }
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_terms, "term long, rows long"
    )
    return partial_counts_df.groupBy("term").agg(F.sum("rows").alias("term_rows"))


def _information_content(n_rows: int) -> Column:
    """Return an entity's information content. Adding 1 to ``n_rows`` keeps it positive for an entity in every row."""
    return log((n_rows + 1) / col("entity_rows"))


def _extract_mentions(pii_df: DataFrame) -> DataFrame:
    """Return (``key``, ``entity``) pairs with row count ``copies`` and document frequency ``entity_rows``.

    Entities that occur in exactly the same rows have the same disclosure risk for every term, so only one
    representative is kept. A list of addresses then produces one pair per term instead of one per term and address.
    """
    mentions_df = pii_df.select("key", explode("entities").alias("entity"))
    mentions_df = mentions_df.groupBy("key", "entity").agg(count("*").alias("copies"))
    fingerprint_aggs = F.sum("copies").alias("entity_rows"), bit_xor(
        xxhash64("key")
    ).alias("rows_hash")
    by_fingerprint = (
        mentions_df.groupBy("entity")
        .agg(*fingerprint_aggs)
        .groupBy("entity_rows", "rows_hash")
    )
    representatives_df = by_fingerprint.agg(F.min("entity").alias("entity")).drop(
        "rows_hash"
    )
    return salted_join(
        mentions_df, representatives_df, ["entity"], deterministic_salt("key"), "inner"
    )


def _build_entity_term_pairs(
    pii_df: DataFrame, texts_df: DataFrame, n_rows: int, threshold: float
) -> DataFrame:
    """Pair each mention with every ``term`` in its row that is rare enough to reach the risk ``threshold``.

    A pair co-occurs in at most ``entity_rows`` rows, so terms with a document frequency above
    ``entity_rows * exp((1 - threshold) * IC)`` can be pruned. This bound does not depend on the row, so a pair is
    kept in either all of its rows or none.
    """
    # Add 1 to allow for rounding error.
    max_doc_freq = (
        col("entity_rows") * exp((1 - threshold) * _information_content(n_rows)) + 1
    )
    mentions_df = materialize_as_work_table(_extract_mentions(pii_df))
    bounds_df = mentions_df.groupBy("key").agg(F.max(max_doc_freq).alias("ceiling"))
    terms_df = (
        pii_df.select("key", "terms").dropDuplicates(["key"]).join(bounds_df, "key")
    )
    terms_df = terms_df.select("key", "ceiling", explode("terms").alias("term"))
    # A term that only appears attached to an entity is not in the corpus vocabulary, so default its frequency to 0.
    terms_df = salted_join(
        terms_df,
        _compute_document_frequencies(texts_df),
        ["term"],
        deterministic_salt("key"),
        "left",
    ).fillna({"term_rows": 0})
    rare_terms_df = terms_df.filter(col("term_rows") <= col("ceiling")).drop("ceiling")
    return rare_terms_df.join(mentions_df, "key").filter(
        col("term_rows") <= max_doc_freq
    )


def _compute_disclosure_risk(pairs_df: DataFrame, n_rows: int) -> DataFrame:
    """Compute the ``disclosure`` risk (PMI / IC) of each (``entity``, ``term``) pair."""
    cooccurrences_df = pairs_df.groupBy(
        "entity", "term", "entity_rows", "term_rows"
    ).agg(F.sum("copies").alias("count"))
    entity_ic = _information_content(n_rows)
    pmi = entity_ic + log(col("count") / greatest("term_rows", "count"))
    return cooccurrences_df.select(
        "entity", "term", (pmi / entity_ic).alias("disclosure")
    )


def _generalise_term(term: str) -> str:
    if term.isalpha():
        return "[NAME]" if term.istitle() else "[WORD]"
    return "[NUMBER]" if term.isdigit() else "[CODE]"


def _replace_spans(text: str, replacements: list[tuple[Span, str]]) -> str:
    """Apply span replacements to a text. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span, replacement in sorted(
        replacements, key=lambda pair: (pair[0].start, -pair[0].end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _sanitise_rows(df: DataFrame, remove_threshold: float) -> DataFrame:
    def redact_text(
        text: str, normalised: str, spans: list[dict], risks: list[tuple] | None
    ) -> tuple[list[Span], str]:
        entities = [Span(**span) for span in spans]
        risk_by_term = dict(risks or ())
        replacements = [(span, f"[{span.kind.upper()}]") for span in entities]
        for term in (
            _TERM_PATTERN.finditer(_mask_entities(normalised, entities))
            if risk_by_term
            else ()
        ):
            if (risk := risk_by_term.get(_hash_word(term[0]))) is not None:
                replacement = (
                    ""
                    if risk >= remove_threshold
                    else _generalise_term(text[term.start() : term.end()])
                )
                replacements.append((Span(TERM_KIND, *term.span()), replacement))
        return [span for span, _ in replacements], _replace_spans(text, replacements)

    def sanitise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            columns = (
                batch["text"],
                normalise_texts(batch["text"]),
                batch["spans"],
                batch["risks"],
            )
            spans, texts = zip(
                *map(redact_text, *(column.to_pylist() for column in columns))
            )
            yield pa.record_batch(
                [batch["doc_id"], pa.array(spans, _SPANS_TYPE), texts],
                ["doc_id", "spans", "sanitised"],
            )

    return df.mapInArrow(
        sanitise_partition, f"doc_id long, {_SPANS_DDL}, sanitised string"
    )


def sanitise(
    docs: DataFrame, generalise_threshold: float = 0.85, remove_threshold: float = 0.99
) -> DataFrame:
    """Return each row's ``doc_id``, redacted ``spans`` and ``sanitised`` text (null if nothing was redacted).

    Entities (see ``personal_data``) are replaced with a placeholder for their kind. Each term, a case-insensitive
    alphanumeric token, is scored against every entity in the same row, at any distance and even if they co-occur
    only once. In rows containing both, every occurrence of the term is replaced with its class, such as ``[NAME]``,
    if the disclosure risk is at least ``generalise_threshold``, and removed if it also reaches ``remove_threshold``.
    Spans use code point offsets and are ordered by kind (terms last), then start.

    Texts without entities, including null and empty ones, are not redacted. Every row counts as a document and is
    evaluated on its own text, including duplicates and rows with null ids. Only texts with entities are materialised
    and shuffled.
    """
    texts_df = prepare_worker_input(docs)
    scanned_df = materialize_as_work_table(
        _detect_entities(texts_df).withColumn(
            "key", row_key(col("doc_id"), col("text"))
        )
    )
    pii_df = scanned_df.filter(col("key").isNotNull())
    n_rows = scanned_df.count()
    pairs_df = materialize_as_work_table(
        _build_entity_term_pairs(pii_df, texts_df, n_rows, generalise_threshold)
    )
    high_risk_df = materialize_as_work_table(
        _compute_disclosure_risk(pairs_df, n_rows).filter(
            col("disclosure") >= generalise_threshold
        )
    )

    scored_pairs_df = salted_join(
        pairs_df, high_risk_df, ["entity", "term"], deterministic_salt("key"), "inner"
    )
    max_risk_df = scored_pairs_df.groupBy("key", "term").agg(
        F.max("disclosure").alias("disclosure")
    )
    risks_df = max_risk_df.groupBy("key").agg(
        map_from_entries(collect_list(struct("term", "disclosure"))).alias("risks")
    )
    sanitised_df = _sanitise_rows(
        pii_df.join(risks_df, "key", "left").select("doc_id", "text", "spans", "risks"),
        remove_threshold,
    )
    unchanged_df = scanned_df.filter(col("key").isNull()).select("doc_id", "spans")
    return sanitised_df.unionByName(unchanged_df, allowMissingColumns=True)
