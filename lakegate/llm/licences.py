"""Detect licences by matching the SHA-256 digest of their canonicalised text.

Canonicalisation follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list markers,
copyright lines and spelling variants. Any other difference in wording prevents a match; there is no fuzzy matching.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    split,
    struct,
    transform,
    trim,
    when,
)

from lakegate.llm import known_licences
from lakegate.llm.corpus import select_id_and_text
from lakegate.operators.skew import broadcast_if_small
from lakegate.storage.workspace import materialize_as_work_table

# Maps equivalent spellings in licence texts to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "sub license": "sublicense",
    "whilst": "while",
}

# Matches a copyright line or a list marker after any comment characters. "Copyright" must be followed by a symbol,
# a year or a placeholder, so that a wrapped line starting with "Copyright holders ..." is not matched.
_LINE_PREFIX = (
    r"\n(?:[^\p{L}\p{N}\n(©]*+)"
    r"(?:(?:copyright[ :]*+(?:\(c\)|[©<\[{]|\d{4})|©|\(c\) *+\d{4})[^\n]*+|\(?(?:\d{1,2}|[a-z])[.)](?= ))"
)
_PUNCTUATION = r"[^a-z \n\p{L}\p{N}]+"


def _simplify_text(text: Column) -> Column:
    """Lowercase the text and strip copyright lines, list markers and punctuation, preserving line breaks."""
    lines = concat(lit("\n"), replace(lower(text), lit("&"), lit(" and ")))
    return regexp_replace(regexp_replace(lines, _LINE_PREFIX, "\n"), _PUNCTUATION, " ")


def _canonicalise(simplified: Column) -> Column:
    """Collapse simplified text into a single line and normalise spelling variants."""
    text = trim(regexp_replace(replace(simplified, lit("\n"), lit(" ")), "  +", " "))
    for variant, canonical in SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    # When followed by more text, this phrase is left over from a copyright line.
    return replace(text, lit("all rights reserved "), lit(""))


def compute_licence_digests(licence_texts: DataFrame) -> DataFrame:
    """Convert (``licence``, ``text``) rows to distinct rows of ``licence``, ``digest`` and canonical byte ``size``."""
    canonical_df = licence_texts.select(
        "licence", _canonicalise(_simplify_text(col("text"))).alias("text")
    ).dropna()
    digests_df = canonical_df.select(
        "licence", sha2("text", 256).alias("digest"), octet_length("text").alias("size")
    )
    return digests_df.filter(col("size") > 0).distinct()


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in licence catalogue as a DataFrame with ``licence`` and ``text`` columns."""
    licences, texts = zip(*known_licences.iter_licence_variants())
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def _split_segments(text: Column) -> Column:
    """Return the full text, its multi-line paragraphs and its lines, each tagged with its ``scope``."""

    def tag_with_scope(scope: str, segments: Column) -> Column:
        return transform(
            segments,
            lambda segment: struct(lit(scope).alias("scope"), segment.alias("unit")),
        )

    paragraphs = F.filter(
        split(text, r"\n *\n"),
        lambda segment: segment.contains("\n") & (segment != text),
    )
    return concat(
        tag_with_scope("text", array(text)),
        tag_with_scope("paragraph", paragraphs),
        tag_with_scope("line", split(text, "\n")),
    )


def scan_licences(docs: DataFrame, licence_texts: DataFrame | None = None) -> DataFrame:
    """Match documents against ``licence_texts`` (``licence``, ``text``), which defaults to the built-in catalogue.

    Returns one row per input row with:

    - ``doc_id``
    - ``licence``: the licence matching the full text, or the smallest identifier if several match
    - ``licences``: the sorted identifiers matching the full text or any complete paragraph or line
    - ``canonical_sha256``: the digest of the canonicalised text

    Null and empty texts never match. Rows with null ids and duplicate rows are preserved.
    Only matches and one digest per row are shuffled.
    """
    catalogue_df = materialize_as_work_table(
        compute_licence_digests(
            load_builtin_licences(docs.sparkSession)
            if licence_texts is None
            else licence_texts
        )
    )
    max_licence_bytes = catalogue_df.select(F.max("size")).first()[0] or 0
    lookup_df = catalogue_df.groupBy("digest").agg(
        collect_set("licence").alias("found")
    )

    is_full_text = col("scope") == "text"
    segment = col("unit")
    texts_df = select_id_and_text(docs).select(
        "doc_id",
        md5("text").alias("version"),
        _simplify_text(col("text")).alias("text"),
    )
    segments_df = texts_df.select(
        "doc_id", "version", inline(_split_segments(col("text")))
    ).withColumn("unit", _canonicalise(segment))
    digest = when(
        is_full_text | (octet_length(segment) <= max_licence_bytes), sha2(segment, 256)
    ).alias("digest")
    joined_df = segments_df.select("doc_id", "version", "scope", digest).join(
        broadcast_if_small(lookup_df), "digest", "left"
    )
    results_df = (
        joined_df.filter(is_full_text | col("found").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            F.min(when(is_full_text, array_min("found"))).alias("licence"),
            array_sort(array_distinct(flatten(collect_set("found")))).alias("licences"),
            F.min(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            count_if(is_full_text).alias("rows"),
        )
    )
    return results_df.withColumn("rows", explode(sequence(lit(1), "rows"))).drop(
        "version", "rows"
    )
