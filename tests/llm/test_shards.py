from pyspark.sql.functions import col, lit

from lakegate.llm.shards import Shards


def test_excludes_rows_from_shards_spanning_multiple_bitmaps(spark):
    n_rows = 150_000
    shards = Shards.store(
        spark.range(0, n_rows, 1, 2).select(
            col("id").alias("doc_id"), lit("x").alias("text")
        )
    )
    excluded_df = shards.table.filter("doc_id % 3 = 0 AND doc_id < 100000")
    remaining_ids = (
        shards.without(excluded_df).select("doc_id").toArrow()["doc_id"].to_pylist()
    )
    assert sorted(remaining_ids) == [
        doc_id for doc_id in range(n_rows) if doc_id % 3 or doc_id >= 100_000
    ]
