"""The cleaning and enrichment steps of the sales job.

Each step is a DataFrame → DataFrame function. With ``validate=True`` (the
default) a step also runs one aggregate over the rows it keeps and raises
``ValueError`` if any conversion failed there, which is the step's eager
contract on a lazy engine; ``validate=False`` leaves the plan fully lazy and
lets failed conversions through as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.functions.checks import check_key_types, fail_on_use, raise_if_any, require_columns
from uriage.functions.values import cast_int_strict, line_amount, parse_datetime, parse_datetime_failed
from uriage.operators.cleaning import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    drop_null_rows,
    fill_constant,
    fill_median,
    project_columns,
)
from uriage.operators.joins import lookup_columns, semi_join_fk

SALES_REQUIRED = ("quantity", "sale_date", "discount_rate", "customer_id", "product_id")
COMPLETE_COLUMNS = ("quantity", "sale_date", "discount_rate")


def clean_customers(customers: DataFrame, *, validate: bool = True) -> DataFrame:
    """Fill emails, fill ages with the exact median, truncate ages, parse ``registered_at``.

    Every row is kept. ``registered_at`` is parsed only if present. Fails
    with ``KeyError`` when ``email`` or ``age`` is absent and, when
    validating, with ``ValueError`` when an age cannot become a whole number
    (for example, every age missing) or a registration date is unreadable.
    """
    require_columns(customers, ["email", "age"], "customers")
    df = fill_constant(customers, "email")
    df = fill_median(df, "age")
    df = df.withColumn("age", cast_int_strict("age"))
    failures = {"age is missing or not finite": F.col("age").isNull()}
    if "registered_at" in customers.columns:
        df = df.withColumn("_raw_registered_at", F.col("registered_at")).withColumn(
            "registered_at", parse_datetime("registered_at")
        )
        failures["registered_at unreadable"] = parse_datetime_failed("_raw_registered_at", "registered_at")
    if validate:
        raise_if_any(df, failures)
    return df.select(*customers.columns)


def clean_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, *, validate: bool = True) -> DataFrame:
    """Drop incomplete rows, then orphans, then type ``quantity`` and ``sale_date``.

    A row is complete when quantity, sale_date and discount_rate are all
    present. A row is an orphan when its customer or product key is absent
    from that dimension (a NULL key matches only a NULL key). Kept rows keep
    every column in input order; ``quantity`` becomes a truncated ``bigint``
    and ``sale_date`` a ``timestamp_ntz``. When validating, an unreadable date
    or non-finite quantity on a kept row raises ``ValueError``.
    """
    require_columns(sales, SALES_REQUIRED, "sales")
    require_columns(customers, ["customer_id"], "customers")
    require_columns(products, ["product_id"], "products")
    df = drop_null_rows(sales, COMPLETE_COLUMNS)
    df = semi_join_fk(df, [(customers, "customer_id"), (products, "product_id")])
    df = df.withColumn("_raw_sale_date", F.col("sale_date")).withColumns(
        {"quantity": cast_int_strict("quantity"), "sale_date": parse_datetime("sale_date")}
    )
    if validate:
        raise_if_any(
            df,
            {
                "sale_date unreadable": parse_datetime_failed("_raw_sale_date", "sale_date"),
                "quantity not finite": F.col("quantity").isNull(),
            },
        )
    return df.select(*sales.columns)


def _attach_and_price(sales: DataFrame, customers: DataFrame, products: DataFrame, how: str) -> DataFrame:
    cust = project_columns(customers, CUSTOMER_ATTRIBUTES)
    prod = project_columns(products, PRODUCT_ATTRIBUTES)
    df = lookup_columns(sales, cust, "customer_id", CUSTOMER_ATTRIBUTES[1:], how=how, counted=sales)
    df = lookup_columns(df, prod, "product_id", PRODUCT_ATTRIBUTES[1:], how=how, counted=sales)
    return df.withColumn("total_amount", line_amount("unit_price", "quantity", "discount_rate"))


def merge_and_enrich(sales: DataFrame, customers: DataFrame, products: DataFrame, *, validate: bool = True) -> DataFrame:
    """Left-join sales to customer and product attributes and price each line.

    Adds name, prefecture, product_name, category, unit_price and
    total_amount after the sales columns. A key repeated in a dimension
    yields one row per match. When validating, a row without a price (or
    quantity) raises ``ValueError``.
    """
    require_columns(sales, ["customer_id", "product_id", "quantity", "discount_rate"], "sales")
    df = _attach_and_price(sales, customers, products, "left")
    if validate:
        raise_if_any(df, {"line amount cannot be computed (missing price?)": F.col("total_amount").isNull()})
    return df


def clean_and_enrich(
    sales: DataFrame, customers: DataFrame, products: DataFrame, *, validate: bool = True, on_use: bool = False
) -> DataFrame:
    """``merge_and_enrich(clean_sales(sales, customers, products), customers, products)`` in one plan.

    Keeping a sale only if its keys exist and then left-joining the same
    dimensions gives exactly the rows of two null-safe inner joins, so the
    semi joins are folded into the lookups: two joins instead of four, one
    validation pass instead of two. Both dimensions are broadcast when their
    checked size allows, so the sales table is then never shuffled.

    With ``on_use=True`` rows aren't validated here but by the job that uses their
    ``total_amount``: it fails at the first bad row, and the sales are read only once.
    """
    require_columns(sales, SALES_REQUIRED, "sales")
    clash = set(sales.columns) & {"name", "prefecture", "product_name", "category", "unit_price"}
    if clash:
        return merge_and_enrich(
            clean_sales(sales, customers, products, validate=validate), customers, products, validate=validate
        )
    check_key_types(sales, customers, "customer_id")
    check_key_types(sales, products, "product_id")
    df = drop_null_rows(sales, COMPLETE_COLUMNS)
    # A validation pass needs prices but no customers, so it can leave out a join that comes last. Without
    # one, the sales meet the customers, usually the larger table, while their rows are still narrow.
    dimensions = [(products, PRODUCT_ATTRIBUTES), (customers, CUSTOMER_ATTRIBUTES)]
    for dim, (key, *attributes) in reversed(dimensions) if on_use else dimensions:
        df = lookup_columns(df, project_columns(dim, [key, *attributes]), key, attributes, how="inner", counted=sales)
    df = df.withColumn("_raw_sale_date", F.col("sale_date")).withColumns(
        {"quantity": cast_int_strict("quantity"), "sale_date": parse_datetime("sale_date")}
    )
    df = df.withColumn("total_amount", line_amount("unit_price", "quantity", "discount_rate"))
    failures = {
        "sale_date unreadable": parse_datetime_failed("_raw_sale_date", "sale_date"),
        "quantity not finite": F.col("quantity").isNull(),
        "line amount cannot be computed (missing price?)": F.col("total_amount").isNull(),
    }
    if on_use:
        df = df.withColumn("total_amount", fail_on_use(F.col("total_amount"), failures))
    elif validate:
        raise_if_any(df, failures)
    return df.select(*sales.columns, *CUSTOMER_ATTRIBUTES[1:], *PRODUCT_ATTRIBUTES[1:], "total_amount")
