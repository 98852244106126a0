"""Cleaning operators: fill, drop and project, each a plain DataFrame → DataFrame step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uriage.functions.checks import require_columns
from uriage.functions.values import null_if_nan

DEFAULT_EMAIL = "unknown@example.com"


def _numeric_missing_as_null(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    return null_if_nan(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c


def fill_constant(df: DataFrame, column: str = "email", value: str = DEFAULT_EMAIL) -> DataFrame:
    """Replace NULL in ``column`` with ``value``, keeping the column's position.

    The column is read as text first, so a column the reader typed as numbers
    (for example because every value was missing) is filled as well.
    """
    require_columns(df, [column])
    return df.withColumn(column, F.coalesce(F.col(column).cast("string"), F.lit(value)))


def exact_median(df: DataFrame, column: str = "age") -> DataFrame:
    """One row, ``median_<column>``: the exact median of the non-missing values.

    NaN counts as missing; an even count averages the two middle values.
    ``F.median`` keeps one counter per distinct value in each partial
    aggregate, which is cheap for ages but grows with a column's cardinality.
    """
    require_columns(df, [column])
    return df.agg(F.median(_numeric_missing_as_null(df, column)).cast("double").alias(f"median_{column}"))


def median_scalar(df: DataFrame, column: str) -> Column:
    """The exact median of ``column`` as a lazy scalar subquery column."""
    return exact_median(df, column).scalar()


def fill_median(df: DataFrame, column: str = "age") -> DataFrame:
    """Replace missing values of ``column`` with its exact whole-table median; no truncation.

    Every row counts, repeats included. With no value at all the column stays NULL.
    """
    require_columns(df, [column])
    filled = F.coalesce(_numeric_missing_as_null(df, column).cast("double"), median_scalar(df, column))
    return df.withColumn(column, filled)


def present(df: DataFrame, column: str) -> Column:
    """True where ``column`` holds a value: not NULL and, for floating columns, not NaN."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, subset: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in subset:
        cond = cond & present(df, c)
    return cond


def drop_null_rows(df: DataFrame, subset: Sequence[str] = ("quantity", "sale_date", "discount_rate")) -> DataFrame:
    """Drop every row in which any column of ``subset`` is NULL or NaN.

    Written as plain not-null predicates so that they reach the Parquet scan.
    """
    subset = list(subset)
    require_columns(df, subset)
    return df.filter(all_present(df, subset))


CUSTOMER_ATTRIBUTES = ("customer_id", "name", "prefecture")
PRODUCT_ATTRIBUTES = ("product_id", "product_name", "category", "unit_price")


def project_columns(df: DataFrame, columns: Sequence[str] = PRODUCT_ATTRIBUTES) -> DataFrame:
    """Exactly ``columns``, in that order; ``KeyError`` before any job if one is absent."""
    columns = list(columns)
    require_columns(df, columns)
    return df.select(*columns)
