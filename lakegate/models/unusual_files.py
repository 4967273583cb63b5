"""Detect anomalous files that pass the fixed quality gates but deviate from the baseline of accepted files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
)

from lakegate.functions.dates import readable_time
from lakegate.functions.numbers import finite_or_null
from lakegate.operators.gates import check_file_quality
from lakegate.storage.workspace import materialize

# Sampling noise (standard deviation) of each file-level feature for a single-row file.
FEATURE_NOISE_SCALES = {
    "log_rows": 0.0,
    "dup_ratio": 0.3,
    "null_ratio": 0.3,
    "bad_date_ratio": 0.3,
    "bad_revenue_ratio": 0.3,
    "log_lag_days": 1.0,
    "log_revenue": 1.0,
}

ANOMALY_THRESHOLD = 3.5

_IQR_PER_STDDEV = 1.349
_MIN_SPREAD = 0.01


def extract_file_features(df: DataFrame) -> DataFrame:
    """Return each file's quality gate result and the features listed in ``FEATURE_NOISE_SCALES``."""
    day = col("day")
    revenue = finite_or_null(col("revenue"))
    lag_days = F.abs(datediff(col("ingestion_timestamp").cast("date"), day))
    file_stats = (
        df.withColumn("day", readable_time(col("order_date")).cast("date"))
        .groupBy("source_file")
        .agg(
            log(count("*")).alias("log_rows"),
            avg((day.isNull() & col("order_date").isNotNull()).cast("int")).alias(
                "bad_date_ratio"
            ),
            (1 - count_if(revenue > 0) / count("*")).alias("bad_revenue_ratio"),
            avg(log1p(lag_days)).alias("log_lag_days"),
            avg(log(revenue)).alias("log_revenue"),
        )
    )
    return (
        check_file_quality(df)
        .join(file_stats, "source_file")
        .select("source_file", "row_count", "accepted", *FEATURE_NOISE_SCALES)
    )


def score_files(df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each file's features, anomaly ``score``, top-scoring feature (``oddest_feature``) and ``is_unusual`` flag.

    The score is the largest absolute robust z-score across features, based on the median and interquartile range of
    accepted files. The scale is widened for small files to account for sampling noise.
    """
    features = materialize(extract_file_features(df))
    baseline = (
        features.filter("accepted")
        .select(
            *(
                percentile_approx(name, [0.25, 0.5, 0.75])
                for name in FEATURE_NOISE_SCALES
            )
        )
        .first()
    )
    z_scores = []
    for (name, noise_scale), quartiles in zip(
        FEATURE_NOISE_SCALES.items(), baseline, strict=True
    ):
        q1, median, q3 = quartiles or (0.0, None, 0.0)
        robust_stddev = max((q3 - q1) / _IQR_PER_STDDEV, _MIN_SPREAD)
        z_score = F.abs(col(name) - median) / sqrt(
            robust_stddev**2 + noise_scale**2 / col("row_count")
        )
        z_scores.append(
            struct(
                coalesce(z_score, lit(0.0)).alias("score"),
                lit(name).alias("oddest_feature"),
            )
        )
    return (
        features.withColumn("oddest", greatest(*z_scores))
        .select(*features.columns, "oddest.*")
        .withColumn("is_unusual", col("accepted") & (col("score") > threshold))
    )
