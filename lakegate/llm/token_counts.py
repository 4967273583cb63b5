"""Count tokens without a shuffle, using an Arrow UDF that encodes batches and returns only the token counts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from lakegate.llm.corpus import prepare_worker_input
from lakegate.llm.encoders import (
    SEGMENT_BYTES,
    get_default_tokenizer_path,
    load_encoder,
)


def token_count(
    text: Column, tokenizer_path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> Column:
    """Return the token count of a text, with no added special tokens, truncation or padding. Null counts as 0.

    Texts larger than ``segment_bytes`` are split at boundaries that do not affect tokenisation, and the segments are
    encoded in batches of similar byte size. The tokenizer file must be at the same path on every executor.
    """
    path = tokenizer_path or get_default_tokenizer_path()

    @arrow_udf("long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(load_encoder(path).lengths(texts.fill_null(""), segment_bytes))

    return count_batch_tokens(text)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    limit: int = 2048,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each row.

    Rows are processed independently, so null ids and duplicate rows are preserved. A null or empty text has zero
    bytes and zero tokens. A long text with no safe split boundary is encoded as a single segment.
    """
    counts_df = prepare_worker_input(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count(col("text"), tokenizer_path, segment_bytes).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
