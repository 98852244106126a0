"""Audit operators: what cleaning drops, why, and what the raw deliveries look like.

All of them are ordinary lazy aggregates over the raw tables. None counts
rows just to log them; each returns a table that can be written or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uriage.functions.checks import require_columns
from uriage.functions.values import parse_datetime, trim_spaces
from uriage.operators.cleaning import all_present
from uriage.operators.joins import flag_known, keyed_join

COMPLETE = ("quantity", "sale_date", "discount_rate")


def classify_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales row with ``_complete``, ``_known_customer`` and ``_known_product`` flags.

    Dimension keys are de-duplicated first, so no row is multiplied.
    """
    require_columns(sales, [*COMPLETE, "customer_id", "product_id"], "sales")
    df = sales.withColumn("_complete", all_present(sales, COMPLETE))
    df = flag_known(df, customers, "customer_id", "_known_customer")
    return flag_known(df, products, "product_id", "_known_product")


def reject_reason():
    """'missing_value', 'unknown_customer', 'unknown_product' or NULL (kept), in that precedence."""
    return (
        F.when(~F.col("_complete"), F.lit("missing_value"))
        .when(~F.col("_known_customer"), F.lit("unknown_customer"))
        .when(~F.col("_known_product"), F.lit("unknown_product"))
    )


def reject_counts(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row: rows_in, dropped_na, dropped_ref, rows_out. A row with both faults counts as missing."""
    c = classify_sales(sales, customers, products)
    return c.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("_complete")).alias("dropped_na"),
        F.count_if(F.col("_complete") & ~(F.col("_known_customer") & F.col("_known_product"))).alias("dropped_ref"),
        F.count_if(F.col("_complete") & F.col("_known_customer") & F.col("_known_product")).alias("rows_out"),
    )


def rejected_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every row cleaning drops, repeats kept, with its ``reason``."""
    c = classify_sales(sales, customers, products).withColumn("reason", reject_reason())
    return c.filter(F.col("reason").isNotNull()).select(*sales.columns, "reason")


def orphan_keys(sales: DataFrame, dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Keys of ``sales`` absent from ``dim``: sales and otherwise-complete rows per key."""
    orphans = keyed_join(sales, dim.select(key), key, "left_anti")
    return orphans.groupBy(key).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(all_present(sales, COMPLETE)).alias("amount_at_risk_rows"),
    ).select(F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("key"), "sales", "amount_at_risk_rows")


def orphan_key_report(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    return orphan_keys(sales, customers, "customer_id", "customer").unionByName(
        orphan_keys(sales, products, "product_id", "product")
    )


def key_conflicts(dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Keys present in two or more rows of ``dim``, with their row and distinct-row counts."""
    others = [c for c in dim.columns]
    versions = dim.groupBy(*others).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
        .filter(F.col("rows") >= 2)
        .select(
            F.lit(dimension).alias("dimension"),
            F.col(key).cast("string").alias("key"),
            F.col("rows").cast("long").alias("rows"),
            F.col("distinct_versions").cast("long").alias("distinct_versions"),
            (F.col("distinct_versions") == 1).alias("identical"),
        )
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls (NaN counts), distinct non-null values, text length and padding.

    One aggregate per table computes every column's figures.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        value = F.nanvl(c, F.lit(None).cast("double")) if is_float else c
        aggs.append(F.count_if(value.isNull()).alias(f"_nulls{i}"))
        aggs.append(F.count_distinct(value).alias(f"_distinct{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(c)).cast("long").alias(f"_len{i}"))
            aggs.append(F.count_if((c == "") | (trim_spaces(c) != c)).alias(f"_pad{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        text = isinstance(f.dataType, T.StringType)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_nulls{i}").cast("long").alias("nulls"),
                F.col(f"_distinct{i}").cast("long").alias("distinct_values"),
                (F.col(f"_len{i}") if text else F.lit(None).cast("long")).alias("max_length"),
                (F.col(f"_pad{i}").cast("long") if text else F.lit(None).cast("long")).alias("blank_or_padded"),
            )
        )
    return row.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        F.col("rows").cast("long").alias("rows"),
        "e.nulls",
        "e.distinct_values",
        "e.max_length",
        "e.blank_or_padded",
    )


def late_arrivals(sales: DataFrame, late_days: int = 3) -> DataFrame:
    """Per arrival day: rows, rows late by at least ``late_days``, the greatest lag, undated rows."""
    day = F.to_date("received_at")
    lag = F.datediff(day, F.to_date(parse_datetime("sale_date")))
    return (
        sales.select(day.alias("received_day"), lag.alias("_lag"))
        .groupBy("received_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") >= late_days).alias("late_rows"),
            F.max("_lag").cast("int").alias("max_lag_days"),
            F.count_if(F.col("_lag").isNull()).alias("undated_rows"),
        )
    )


def unparseable_dates(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows whose non-null sale_date cannot be read; ``would_fail`` if cleaning would keep them."""
    bad = sales.filter(F.col("sale_date").isNotNull() & parse_datetime("sale_date").isNull())
    c = classify_sales(bad, customers, products)
    return c.select(
        "sale_id",
        "sale_date",
        "received_at",
        (F.col("_complete") & F.col("_known_customer") & F.col("_known_product")).alias("would_fail"),
    )
