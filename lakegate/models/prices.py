"""Predict a unit price as the product's list price times a factor for the discount code and the quantity.

Both components are medians, fitted alternately, so they are robust to outliers such as prices inflated 100x. The
input is scanned once to build a histogram, which is used for all fitting.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    isnull,
    least,
    lit,
    log,
    lower,
    percentile,
    rint,
    signum,
    trim,
    when,
)

from lakegate.functions.numbers import finite_or_null
from lakegate.operators.skew import arrival_salt, lookup_join, salt
from lakegate.storage.workspace import materialize

# The quantities at which a volume discount may start.
QUANTITY_BREAKPOINTS = (5, 10, 20, 50, 100)

# Combinations of discount code and quantity band with fewer rows than this use the list price.
MIN_ROWS_PER_FACTOR = 5

# Prices are quantised to steps of 0.001% on a log scale. This turns factors into additive offsets and bounds the
# distinct values an exact median must buffer to 230,000 per power of ten, regardless of a product's row count.
_STEPS_PER_LOG = 100_000
_MAX_STEP = 700 * _STEPS_PER_LOG

_PRODUCT = ["_product"]
_TERMS = ["_code", "_band"]


def _add_features(df: DataFrame) -> DataFrame:
    def normalise(col_name: str) -> Column:
        return coalesce(lower(trim(col_name)), lit(""))

    quantity = coalesce("quantity", lit(1))
    band = sum(
        (quantity >= threshold).cast("int") for threshold in QUANTITY_BREAKPOINTS
    )
    return df.withColumns(
        {
            "_product": normalise("product"),
            "_code": normalise("discount_code"),
            "_band": band,
        }
    )


def _median(steps: Column) -> Column:
    return F.round(percentile(steps, 0.5, col("count"))).cast("bigint")


@dataclass(frozen=True)
class PriceModel:
    """Log-price model with a base level per product and an offset per discount code and quantity band.

    ``typical_level`` is the fallback for unknown products, or None if there were no valid training rows.
    """

    levels: DataFrame
    offsets: DataFrame
    typical_level: int | None

    @classmethod
    def fit(cls, df: DataFrame) -> "PriceModel":
        """Fit the model on rows with a finite, positive price."""
        price, step = col("unit_price"), col("step")
        price_step = rint(log(price) * _STEPS_PER_LOG).cast("bigint").alias("step")
        histogram = materialize(
            _add_features(df.filter(finite_or_null(price) > 0))
            .groupBy(*_PRODUCT, *_TERMS, price_step)
            .count()
        )

        initial_levels = histogram.groupBy(*_PRODUCT).agg(_median(step).alias("_level"))
        offset = when(
            F.sum("count") >= MIN_ROWS_PER_FACTOR, _median(step - col("_level"))
        ).otherwise(0)
        with_level_df = lookup_join(
            histogram, initial_levels, _PRODUCT, salt(*_TERMS, step)
        )
        offsets = materialize(
            with_level_df.groupBy(*_TERMS).agg(offset.alias("_offset"))
        )

        with_offset_df = lookup_join(
            histogram, offsets, _TERMS, salt(*_PRODUCT), stored=True
        )
        levels = with_offset_df.groupBy(*_PRODUCT).agg(
            _median(step - col("_offset")).alias("_level")
        )
        return cls(
            materialize(levels), offsets, histogram.select(_median(step)).first()[0]
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null prices, adding ``was_filled``, ``predicted_price`` and ``filled_price``.

        Predictions of 1 or more are rounded to the nearest cent. Non-null prices are unchanged in ``filled_price``.
        """
        with_level_df = lookup_join(
            _add_features(df), self.levels, _PRODUCT, arrival_salt(), stored=True
        )
        joined_df = lookup_join(
            with_level_df, self.offsets, _TERMS, arrival_salt(), stored=True
        )
        steps = coalesce("_level", lit(self.typical_level)) + coalesce(
            "_offset", lit(0)
        )
        estimate = exp(
            signum(steps) * least(F.abs(steps), lit(_MAX_STEP)) / _STEPS_PER_LOG
        )
        predicted_price = when(estimate >= 1, rint(estimate * 100) / 100).otherwise(
            estimate
        )
        return joined_df.select(
            *df.columns,
            isnull("unit_price").alias("was_filled"),
            predicted_price.alias("predicted_price"),
            coalesce("unit_price", predicted_price).alias("filled_price"),
        )
