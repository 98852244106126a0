"""Jobs over landing drops: every delivered CSV file, parsed and checked in parallel.

The landing table holds one row per physical line of each file of each drop
(``drop_id, file_name, line_no, line``). Files are never gathered into one
task: each line is parsed by Spark's CSV parser where it lies, and per-file
facts (header, status, counts) come from grouped aggregates keyed by
``(drop_id, file_name)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uriage.functions.values import (
    DECIMAL_PATTERN,
    cast_int_strict,
    line_amount,
    parse_datetime,
    parse_datetime_failed,
)
from uriage.operators.cleaning import DEFAULT_EMAIL
from uriage.sources import landing
from uriage.sources.csv_files import write_csv
from uriage.sources.scratch import fresh_dir, setting, stored
from uriage.sources.tables import read_table

CUSTOMER_COLUMNS = ("customer_id", "name", "email", "age", "prefecture", "registered_at")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_price")
SALES_COLUMNS = ("sale_id", "customer_id", "product_id", "quantity", "sale_date", "discount_rate")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_lines(read_table(spark, folder, "inbound_csv"))


def extract_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: header columns, 'ok' or 'malformed', data rows, and whether its drop is usable."""
    return landing.file_status(_lines(spark, folder))


def infer_landing_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of every well-formed landing file: the type that all of its values have, so extra columns load typed."""
    return landing.column_types(_lines(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sale rows of every well-formed landing sales.csv whose numbers all read."""
    return landing.typed_sales_lines(_lines(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every faulty landing line with its reason as a quarantine table, and return it.

    The table goes to ``out_dir`` (a fresh folder under the checkpoint folder
    when not given) and is read back from there, so it can be inspected and
    replayed after the run.
    """
    target = out_dir or fresh_dir(spark, "quarantine-lines")
    landing.malformed_lines(_lines(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _number(c: str):
    """A decimal text as a double; NULL for NULL. ``_bad_number`` flags the rest."""
    return F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double"))


def _bad_number(c: str):
    return F.col(c).isNotNull() & ~F.col(c).rlike(DECIMAL_PATTERN)


def _per_drop_failures(df: DataFrame, condition, alias: str) -> DataFrame:
    return df.groupBy("drop_id").agg(F.count_if(condition).alias(alias))


def clean_drops(lines: DataFrame):
    """Run the cleaning and enrichment steps on every readable drop separately, all drops together.

    Every join and aggregate is keyed by ``drop_id`` as well, so each drop
    sees only its own customers, products and median age. Returns
    ``(files, enriched, failures)``: the per-file status, the enriched rows
    of readable drops (``drop_id`` first) and one row per readable drop with
    the number of rows that each step failed to convert.

    Parsed lines, file status and enriched rows are stored under the checkpoint folder, so each
    is worked out once, though many steps read them.
    """
    work = fresh_dir(lines.sparkSession, "drops-work")
    lines = stored(lines.select(*landing.FILE_KEYS, "line_no", "text", "fields"), f"{work}/lines")
    files = stored(landing.file_status(lines), f"{work}/files")
    readable = files.filter("drop_ok").select("drop_id").distinct()

    def rows(name, columns):
        return landing.file_rows(lines, name, columns).join(readable, "drop_id", "left_semi")

    customers = rows("customers.csv", CUSTOMER_COLUMNS)
    products = rows("products.csv", PRODUCT_COLUMNS)
    sales = rows("sales.csv", SALES_COLUMNS)

    # Customers: fill email, fill age with the drop's exact median, truncate, parse the date.
    customers = customers.withColumn("age_value", _number("age"))
    medians = customers.groupBy("drop_id").agg(F.median("age_value").alias("median_age"))
    customers = customers.join(medians, "drop_id", "left").withColumns(
        {
            "email": F.coalesce(F.col("email"), F.lit(DEFAULT_EMAIL)),
            "age_int": cast_int_strict(F.coalesce(F.col("age_value"), F.col("median_age"))),
            "registered": parse_datetime("registered_at"),
        }
    )
    customer_failures = _per_drop_failures(
        customers,
        _bad_number("age") | F.col("age_int").isNull() | parse_datetime_failed("registered_at", "registered"),
        "customer_failures",
    )

    # Sales: drop incomplete rows, keep those whose keys exist in the drop, type the survivors.
    complete = sales.dropna(subset=["quantity", "sale_date", "discount_rate"])
    cust = customers.select("drop_id", F.col("customer_id").alias("c_id"), "name", "prefecture")
    prod = products.select(
        "drop_id", F.col("product_id").alias("p_id"), "product_name", "category",
        F.col("unit_price").alias("unit_price_text"),
    )
    typed = complete.withColumns(
        {
            "quantity_value": _number("quantity"),
            "discount_value": _number("discount_rate"),
            "sale_ts": parse_datetime("sale_date"),
        }
    ).withColumn("quantity_int", cast_int_strict("quantity_value"))
    sale_failed = _bad_number("quantity") | F.col("quantity_int").isNull() | parse_datetime_failed("sale_date", "sale_ts")
    typed = typed.withColumn("sale_failed", sale_failed)

    # Enrichment: only sales whose keys exist are kept, so the lookups are inner joins on (drop, key).
    enriched = (
        typed.alias("s")
        .join(cust.alias("c"), (F.col("s.drop_id") == F.col("c.drop_id")) & F.col("s.customer_id").eqNullSafe(F.col("c.c_id")))
        .join(prod.alias("p"), (F.col("s.drop_id") == F.col("p.drop_id")) & F.col("s.product_id").eqNullSafe(F.col("p.p_id")))
        .select(
            F.col("s.drop_id").alias("drop_id"),
            "s.sale_id", "s.customer_id", "s.product_id",
            F.col("s.quantity_int").alias("quantity"),
            F.col("s.sale_ts").alias("sale_date"),
            F.col("s.discount_value").alias("discount_rate"),
            "c.name", "c.prefecture", "p.product_name", "p.category",
            _number("p.unit_price_text").alias("unit_price"),
            F.col("p.unit_price_text"), "s.sale_failed",
        )
        .withColumn("total_amount", line_amount("unit_price", "quantity", "discount_rate"))
    )
    price_failed = _bad_number("unit_price_text") | F.col("discount_rate").isNull() | F.col("total_amount").isNull()
    enriched = enriched.withColumn("price_failed", price_failed)
    enriched = enriched.withColumn("unit_price", F.col("unit_price").try_cast("long")).drop("unit_price_text")
    enriched = stored(enriched, f"{work}/enriched")
    row_failures = enriched.groupBy("drop_id").agg(
        F.count_if("sale_failed").alias("sales_failures"), F.count_if("price_failed").alias("enrich_failures")
    )

    failures = (
        readable.join(customer_failures, "drop_id", "left")
        .join(row_failures, "drop_id", "left")
        .fillna(0, subset=["customer_failures", "sales_failures", "enrich_failures"])
    )
    return files, enriched.drop("sale_failed", "price_failed"), failures


def drop_outcomes(files: DataFrame, enriched: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per drop: status ('ok', 'read_error', 'value_error'), enriched rows and revenue of ok drops."""
    drops = files.groupBy("drop_id").agg(F.bool_and("drop_ok").alias("drop_ok"))
    totals = enriched.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_amount").alias("_amount")
    )
    failed = F.col("customer_failures") + F.col("sales_failures") + F.col("enrich_failures") > 0
    status = (
        F.when(~F.col("drop_ok"), F.lit("read_error"))
        .when(failed, F.lit("value_error"))
        .otherwise(F.lit("ok"))
    )
    out = drops.join(failures, "drop_id", "left").join(totals, "drop_id", "left").withColumn("status", status)
    ok = F.col("status") == "ok"
    return out.select(
        "drop_id",
        "status",
        F.when(ok, F.coalesce(F.col("_rows"), F.lit(0))).cast("long").alias("enriched_rows"),
        F.when(ok, F.coalesce(F.col("_amount"), F.lit(0))).cast("long").alias("total_amount"),
    )


def write_drop_outputs(enriched_ok: DataFrame, out_dir: str) -> None:
    """Write the enriched rows and the three reports of every ok drop, one folder per drop.

    Drop ``D`` has its own folder ``drop_id=D`` with a folder ``output=<file name>`` for each of the
    four; a drop that failed has none. Rows are dealt by drop before they are written, so a
    small drop has one file for each output. Creating files takes longest, so all cores share
    the drops, however few bytes they hold.
    """
    base = out_dir.rstrip("/")

    def write(rows: DataFrame, name: str, order_by: list | None = None) -> None:
        dealt = rows.withColumn("output", F.lit(name)).hint("rebalance", "drop_id")
        with setting(rows.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
            write_csv(dealt, base, partition_by=["drop_id", "output"], order_by=order_by)

    write(enriched_ok, "sales_enriched.csv")
    customer = (
        enriched_ok.dropna(subset=["customer_id", "name"])
        .groupBy("drop_id", "customer_id", "name")
        .agg(F.count("sale_id").alias("purchase_count"), F.sum("total_amount").alias("total_amount"),
             F.rint(F.avg("total_amount")).cast("long").alias("avg_amount"))
    )
    category = (
        enriched_ok.dropna(subset=["category"])
        .groupBy("drop_id", "category")
        .agg(F.count("sale_id").alias("sale_count"), F.sum("quantity").alias("total_quantity"),
             F.sum("total_amount").alias("total_amount"))
    )
    daily = (
        enriched_ok.dropna(subset=["sale_date"])
        .groupBy("drop_id", "sale_date")
        .agg(F.count("sale_id").alias("sale_count"), F.sum("total_amount").alias("total_amount"))
    )
    write(customer, "customer_summary.csv", [F.desc("total_amount"), "customer_id", "name"])
    write(category, "category_summary.csv", [F.desc("total_amount"), "category"])
    write(daily, "daily_sales.csv", ["sale_date"])


def etl_per_drop(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole job on every landing drop separately; write ok drops' outputs; report each drop.

    Outputs go to ``out_dir`` (a fresh folder under the checkpoint folder when
    not given). The outcome table and the four outputs read stored rows instead of
    re-parsing the lines, and a lost executor never forces the parse to run again.
    """
    target = (out_dir or fresh_dir(spark, "drops")).rstrip("/")
    files, enriched, failures = clean_drops(_lines(spark, folder))
    outcomes = stored(drop_outcomes(files, enriched, failures), fresh_dir(spark, "drop-outcomes"))
    ok = outcomes.filter(F.col("status") == "ok").select("drop_id")
    write_drop_outputs(enriched.join(ok, "drop_id", "left_semi"), target)
    return outcomes
