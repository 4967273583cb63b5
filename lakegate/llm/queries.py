"""Ready-made reports over a folder that holds ``documents.parquet`` and ``benchmark.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from lakegate.llm.decontamination import find_leaks
from lakegate.llm.exact_dedup import find_copies
from lakegate.llm.jaccard_join import similar_groups
from lakegate.llm.licences import scan_licences
from lakegate.llm.packing import pack_documents
from lakegate.llm.personal_data import PII_KINDS
from lakegate.llm.pii import sanitise
from lakegate.llm.quality import score_quality
from lakegate.llm.substring_dedup import remove_repeated_words
from lakegate.llm.suffix_dedup import remove_repeated_bytes
from lakegate.llm.token_counts import count_tokens
from lakegate.storage.files import estimated_bytes

_MIN_SPLIT_BYTES = 4 << 20


def load(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``. Rebalance ``documents`` if it is too small to split across all cores."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    is_small = (
        estimated_bytes(df) < spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    )
    return (
        df.hint("rebalance", "doc_id") if table_name == "documents" and is_small else df
    )


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the position and checksum of each packed piece, plus any ``extra_cols``."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and report the position of each piece."""
    return build_piece_manifest(pack_documents(load(spark, data_dir)))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document matches in full or contains."""
    return scan_licences(load(spark, data_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that are duplicated in the corpus."""
    return remove_repeated_bytes(load(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similar_groups(load(spark, data_dir), shingle_words=3, threshold=0.9)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII entities, and of terms that could re-identify them, in each document."""
    return sanitise(load(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(load(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word sequences that are duplicated in the corpus."""
    deduplicated_df = remove_repeated_words(load(spark, data_dir), window=35)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, after normalising whitespace."""
    return find_copies(load(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and keep flag, using a model trained on the same corpus."""
    return score_quality(load(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and which item."""
    return find_leaks(load(spark, data_dir), load(spark, data_dir, "benchmark")).drop(
        "tiles"
    )


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY text)
"""

REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, md5_number(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS run
    FROM places
), starts AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
