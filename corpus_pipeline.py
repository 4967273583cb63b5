"""Build packed training sequences from raw documents: quality filter, exact and near dedup, decontaminate, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Every stage but the last
filters ``docs`` and preserves all its columns, regardless of their names. All stages accept an empty table. Null texts
are dropped as low quality, duplicate rows are reduced to one, and null ids rank last in tie-breaks; see each operator.
"""

from pyspark.sql import DataFrame, SparkSession

from lakegate.llm.decontamination import drop_leaks
from lakegate.llm.exact_dedup import drop_copies
from lakegate.llm.jaccard_join import drop_near_copies
from lakegate.llm.packing import pack_documents
from lakegate.llm.quality import drop_low_quality
from lakegate.llm.queries import load, build_piece_manifest
from lakegate.storage.workspace import materialize_as_work_table


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on weak labels from the same corpus."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the lowest id."""
    return drop_copies(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, at a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_copies(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    return drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their token ids and checksums."""
    return build_piece_manifest(pack_documents(docs), "token_ids")


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared work directory."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_work_table(stage(spark, docs, sf_dir))
    return docs
