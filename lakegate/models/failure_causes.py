"""Predict the exception type of a failed attempt from its task log, using multinomial naive Bayes on word features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from lakegate.columns import ATTEMPT_KEYS
from lakegate.functions.dates import timestamp_literal
from lakegate.monitoring.logs import (
    get_failures,
    get_last_lines,
    filter_lines_by_attempts,
)
from lakegate.operators.skew import lookup_join, salt, salted_join
from lakegate.storage.workspace import materialize

LABEL_COLUMN = "recorded_cause"

# A word gets weight 1 for each tail line that contains it, and BODY_WEIGHT once for appearing anywhere in the log.
INFORMATIVE_LINES = 12
BODY_WEIGHT = 0.2

# Number of feature hashing buckets, which bounds the row count per log and per cause.
NUM_FEATURES = 1 << 18


def recorded_cause(exception_text: Column) -> Column:
    """Extract the text before the first colon of the last non-empty line, or null if that line has no colon."""
    last_line = substring_index(rtrim(exception_text, lit("\r\n")), "\n", -1)
    return when(last_line.contains(":"), substring_index(last_line, ":", 1))


def _extract_log_features(lines: DataFrame) -> DataFrame:
    """Return the ``weight`` of each hashed ``feature`` in each log."""

    def hash_words(df: DataFrame, section: str) -> DataFrame:
        words = array_distinct(regexp_extract_all(lower("log_text"), lit(r"\p{L}+"), 0))
        feature = pmod(F.hash(lit(section), "word"), lit(NUM_FEATURES)).alias("feature")
        return df.select(*ATTEMPT_KEYS, explode(words).alias("word")).select(
            *ATTEMPT_KEYS, feature
        )

    body = hash_words(lines, "body").distinct().withColumn("weight", lit(BODY_WEIGHT))
    tail = hash_words(get_last_lines(lines, INFORMATIVE_LINES), "tail")
    return body.unionByName(
        tail.groupBy(*ATTEMPT_KEYS, "feature").agg(count("*").alias("weight"))
    )


def compute_sparse_weights(feature_counts: DataFrame) -> DataFrame:
    """Return one row per ``feature``, with its log weights (``lifts``) for the causes it was observed with."""
    lift = struct("cause_no", log1p("seen").alias("lift"))
    return feature_counts.groupBy("feature").agg(collect_list(lift).alias("lifts"))


def _select_top_cause(weighted_features: DataFrame, all_causes: Column) -> DataFrame:
    """Select each log's top cause, scoring within its partition to avoid shuffling a row per word and cause."""
    weight, causes = col("weight"), col("causes")
    # Count each feature towards the log length only once, regardless of how many causes it was observed with.
    length = F.sum(when(col("pos") == 0, weight)).alias("length")
    logs = (
        weighted_features.repartition(*ATTEMPT_KEYS)
        .select(*ATTEMPT_KEYS, weight, posexplode("lifts").alias("pos", "entry"))
        .groupBy(*ATTEMPT_KEYS, "entry.cause_no")
        .agg(F.sum(weight * col("entry.lift")).alias("gain"), length)
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            collect_list(struct("cause_no", "gain")).alias("gains"),
            F.sum("length").alias("length"),
        )
        .withColumn("causes", all_causes)
    )

    def score_cause(cause: Column, gain: Column) -> Column:
        # Round so that floating-point summation order cannot break ties. Ties go to the label that sorts last.
        score = F.round(
            cause["log_events"] + gain - col("length") * cause["log_mass"], 6
        )
        return struct(score.alias("score"), cause[LABEL_COLUMN].alias(LABEL_COLUMN))

    # A cause with no matching words can still score highest, so every cause is also scored with zero gain.
    # Gains are positive, so scoring the matched causes twice does not change the maximum.
    scores = concat(
        transform(
            "gains", lambda entry: score_cause(causes[entry["cause_no"]], entry["gain"])
        ),
        transform(causes, lambda cause: score_cause(cause, lit(0.0))),
    )
    return logs.select(
        *ATTEMPT_KEYS, array_max(scores)[LABEL_COLUMN].alias("likeliest")
    )


def _predict_causes(
    features: DataFrame, labels: DataFrame, priors: DataFrame
) -> DataFrame:
    """Predict each log's most likely cause. With Laplace smoothing, only observed cause-feature pairs need a weight."""
    training_groups = features.join(labels, list(ATTEMPT_KEYS)).groupBy(
        LABEL_COLUMN, "feature"
    )
    feature_counts = materialize(
        training_groups.agg(F.sum(col("weight") * col("events")).alias("seen"))
    )
    totals = feature_counts.groupBy(LABEL_COLUMN).agg(F.sum("seen").alias("seen"))
    smoothed_total = coalesce("seen", lit(0.0)) + max(
        feature_counts.select("feature").distinct().count(), 1
    )
    stats = struct(
        LABEL_COLUMN,
        log("events").alias("log_events"),
        log(smoothed_total).alias("log_mass"),
    )
    causes = materialize(
        priors.join(totals, LABEL_COLUMN, "left").agg(
            sort_array(collect_list(stats)).alias("causes")
        )
    )

    cause_indices = causes.select(
        posexplode(col("causes")[LABEL_COLUMN]).alias("cause_no", LABEL_COLUMN)
    )
    weights = compute_sparse_weights(
        feature_counts.join(broadcast(cause_indices), LABEL_COLUMN)
    )
    # Repartition by attempt before the join so that broadcast weights are not shuffled afterwards.
    weighted_features = lookup_join(
        features.repartition(*ATTEMPT_KEYS),
        weights,
        ["feature"],
        salt(*ATTEMPT_KEYS),
        "inner",
    )
    return _select_top_cause(weighted_features, causes.scalar())


def classify_failures(
    events: DataFrame, lines: DataFrame, trained_before: datetime
) -> DataFrame:
    """Return ``recorded_cause`` and ``predicted_cause`` per ERROR record, training on those before ``trained_before``.

    A log that is missing or shares no words with the training logs falls back to the most frequent training cause.
    Every other log is scored against all causes, with no limit on their number.
    """
    cause = col(LABEL_COLUMN)
    labelled_df = get_failures(events).withColumn(
        LABEL_COLUMN, recorded_cause(col("exception_text"))
    )
    failures = materialize(labelled_df.drop("exception_text"))
    training_df = failures.filter(
        cause.isNotNull() & (col("recorded_at") < timestamp_literal(trained_before))
    )
    labels = training_df.groupBy(*ATTEMPT_KEYS, cause).agg(count("*").alias("events"))
    priors = training_df.groupBy(cause).agg(count("*").alias("events"))

    features = materialize(
        _extract_log_features(filter_lines_by_attempts(lines, failures))
    )
    predictions = _predict_causes(features, labels, priors)
    most_frequent_cause = priors.select(max_by(cause, struct("events", cause))).scalar()
    return salted_join(
        failures, predictions, ATTEMPT_KEYS, salt("event_id"), "left"
    ).select(
        "event_id",
        cause,
        coalesce("likeliest", most_frequent_cause).alias("predicted_cause"),
    )
