"""Map source column names to the canonical schema.

These functions operate on a DataFrame with a single schema. For a landing folder with mixed schemas,
``lakegate.sources.records`` and ``lakegate.operators.roles`` apply the same rules per file.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, some

from lakegate.columns import COLUMN_ALIASES, DATE_PATTERN, COLUMN_CANDIDATES, quoted


def _select_by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select and rename columns by position, which works even with duplicate column names."""
    indexed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    return indexed_df.select(
        *(
            col(f"c{positions[name]}").alias(name)
            for name in sorted(positions, key=positions.get)
        )
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names, keeping the first column when names collide."""
    names = [name.strip().lower() for name in df.columns]
    return _select_by_position(df, {name: names.index(name) for name in names})


def apply_aliases(
    df: DataFrame, aliases: Mapping[str, str] = COLUMN_ALIASES
) -> DataFrame:
    """Rename aliases to canonical names. On a collision, keep only the canonical column, or else the leftmost alias."""
    names = df.columns
    targets = [aliases.get(name, name) for name in names]
    return _select_by_position(
        df,
        {
            target: (names if target in names else targets).index(target)
            for target in targets
        },
    )


def detect_date_column(df: DataFrame) -> str | None:
    """Return the name of the leftmost column containing a date-like value, using a single scan."""
    matches_df = df.select(
        *(
            some(col(quoted(name)).cast("string").rlike(DATE_PATTERN))
            for name in df.columns
        )
    )
    return next(
        (
            name
            for name, has_date in zip(df.columns, matches_df.first(), strict=True)
            if has_date
        ),
        None,
    )


def resolve_canonical_columns(df: DataFrame) -> DataFrame:
    """Rename the best candidate columns to ``order_id``, ``revenue`` and ``order_date``.

    If no candidate matches, the id defaults to the first column and the date is detected from the values.
    A column chosen for both the date and another role becomes ``order_date``.
    """
    column_by_role = {
        role: next((name for name in names if name in df.columns), None)
        for role, names in COLUMN_CANDIDATES.items()
    }
    column_by_role["order_id"] = column_by_role["order_id"] or df.columns[0]
    column_by_role["order_date"] = column_by_role["order_date"] or detect_date_column(
        df
    )
    role_by_column = {name: role for role, name in column_by_role.items()}
    return df.toDF(*(role_by_column.get(name, name) for name in df.columns))


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.select(*(quoted(name) for name in columns if name in df.columns))


def union_with_schema_evolution(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, with columns in first-seen order. Columns with conflicting types are cast to string."""
    types_by_column: dict[str, set] = {}
    for df in dfs:
        for name, dtype in df.dtypes:
            types_by_column.setdefault(name, set()).add(dtype)
    aligned_dfs = [
        df.withColumns(
            {
                name: col(quoted(name)).cast("string")
                for name in df.columns
                if len(types_by_column[name]) > 1
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )
