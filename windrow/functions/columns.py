"""Column and DataFrame helpers shared by the operators."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(col: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(col) < float("inf")


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col), col)


def filter_finite_entries(measures: Column) -> Column:
    """Drop null, NaN and infinite values from a map of measures. A null map becomes empty."""
    empty_map = F.create_map().cast("map<string, double>")
    return F.map_filter(
        F.coalesce(measures, empty_map), lambda _, value: is_finite(value)
    )


def floor_to_multiple(col: Column, step: int | Column) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    return col - F.pmod(col, step)


def add_present(left: Column, right: Column) -> Column:
    """Add two partial sums, ignoring nulls (empty sums). Return null if both are null."""
    return F.coalesce(left + right, left, right)


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that they are evaluated once per row.

    Catalyst inlines a column's expression into every filter that references the column.
    A generator that yields exactly one row acts as an optimization barrier to prevent this.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null join keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
