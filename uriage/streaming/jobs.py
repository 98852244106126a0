"""Streaming jobs over a folder of arriving files.

``source`` holds one sub-folder per arrival (for sales lines, Parquet files
with the ``purchases`` columns; for landing drops, Parquet files that hold the
lines of whole CSV files). ``folder`` holds the ``customers`` and
``products`` tables. Each job keeps its sink and checkpoint under ``out_dir``
(a fresh folder under the session's checkpoint folder when not given), runs
until every file present has been processed, and returns its final sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uriage.functions.values import calendar_day
from uriage.operators import lateness
from uriage.operators.versions import latest_versions
from uriage.plans import landing_jobs
from uriage.plans.core_jobs import ENRICHED_SALES_SQL_CTE, MERGE_AND_ENRICH_SQL
from uriage.sources import landing
from uriage.sources.scratch import fresh_dir
from uriage.sources.tables import read_table
from uriage.streaming import sales_streams as S

# Arrival folders taken per micro-batch.
FILES_PER_TRIGGER = 6


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "customers"), read_table(spark, folder, "products")


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return (out_dir or fresh_dir(spark, label)).rstrip("/")


def stream_enriched_append(spark: SparkSession, source: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean, enrich and append every arriving sales line; returns the sink's rows."""
    out = _out(spark, out_dir, "stream-enriched")
    customers, products = _dims(spark, folder)
    S.enrich_to_append_sink(spark, source, customers, products, f"{out}/sink", f"{out}/checkpoint",
                            files_per_trigger=FILES_PER_TRIGGER)
    return S.read_appended(spark, f"{out}/sink")


def stream_daily_sales(spark: SparkSession, source: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per sale day: running line count and revenue, late lines included (state never expires)."""
    out = _out(spark, out_dir, "stream-daily")
    customers, products = _dims(spark, folder)
    return S.upsert_keyed(
        spark, source,
        lambda batch: S.daily_totals_partial(S.enriched_batch(batch, customers, products)),
        S.daily_totals_merge, f"{out}/sink", f"{out}/checkpoint", files_per_trigger=FILES_PER_TRIGGER,
    )


def stream_customer_totals(spark: SparkSession, source: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per customer: purchase count, revenue and last sale, upserted after every batch."""
    out = _out(spark, out_dir, "stream-customers")
    customers, products = _dims(spark, folder)
    return S.upsert_keyed(
        spark, source,
        lambda batch: S.customer_totals_partial(S.enriched_batch(batch, customers, products)),
        S.customer_totals_merge, f"{out}/sink", f"{out}/checkpoint", files_per_trigger=FILES_PER_TRIGGER,
    )


def stream_reject_counts(spark: SparkSession, source: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per arrival day: lines in, dropped for missing values, dropped for unknown keys, kept."""
    out = _out(spark, out_dir, "stream-rejects")
    customers, products = _dims(spark, folder)
    return S.upsert_keyed(
        spark, source,
        lambda batch: S.reject_counts_partial(batch, customers, products),
        S.reject_counts_merge, f"{out}/sink", f"{out}/checkpoint", files_per_trigger=FILES_PER_TRIGGER,
    )


def stream_dedup_sales(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The latest received version of every sale id seen so far; repeats change nothing."""
    out = _out(spark, out_dir, "stream-dedup")
    return S.upsert_keyed(
        spark, source, latest_versions, latest_versions, f"{out}/sink", f"{out}/checkpoint",
        files_per_trigger=FILES_PER_TRIGGER,
    )


def stream_restart_recovery(
    spark: SparkSession, source: str, folder: str, out_dir: str | None = None, stop_in_batch: int = 1
) -> DataFrame:
    """Stop the enrichment stream inside a batch, restart it on its checkpoint, summarise the sink.

    The first run writes batch ``stop_in_batch``'s rows and stops before the
    batch is recorded as done; the restart runs that batch again (replacing
    its folder) and the rest. Returns rows and revenue per arrival day of the
    final sink, which equal the batch job's when no line is lost or doubled.
    """
    out = _out(spark, out_dir, "stream-restart")
    customers, products = _dims(spark, folder)
    sink, checkpoint = f"{out}/sink", f"{out}/checkpoint"
    try:
        S.enrich_to_append_sink(spark, source, customers, products, sink, checkpoint,
                                files_per_trigger=FILES_PER_TRIGGER, stop_in_batch=stop_in_batch)
    except S.StopRequested:
        pass
    S.enrich_to_append_sink(spark, source, customers, products, sink, checkpoint, files_per_trigger=FILES_PER_TRIGGER)
    return (
        S.read_appended(spark, sink)
        .groupBy(calendar_day("received_at").alias("received_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").cast("long").alias("total_amount"))
    )


def stream_closed_days(
    spark: SparkSession, source: str, folder: str, out_dir: str | None = None, allowance: int = 7, stop_in_batch: int | None = None
) -> DataFrame:
    """Daily revenue from a stream that closes a day ``allowance`` days behind the latest sale day.

    Lines for a day that was closed when they were received are ignored but counted. Each
    batch appends the days that it closes, with their final totals, to ``<out>/closed``. What
    the stream must remember is a row per day of receipt and sale day in ``<out>/days``;
    a batch reads what earlier batches wrote there. Returns the totals of all days, open ones too.
    """
    out = _out(spark, out_dir, "stream-closing")
    customers, products = _dims(spark, folder)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        totals = lateness.received_totals(S.enriched_batch(batch, customers, products))
        before = S.read_appended(spark, f"{out}/days", before=batch_id)
        S.append_batch_folder(lateness.judged(totals, before, allowance), f"{out}/days", batch_id)
        closed = lateness.closed_days(S.read_appended(spark, f"{out}/days", before=batch_id + 1), allowance)
        done = S.read_appended(spark, f"{out}/closed", before=batch_id)
        S.append_batch_folder(closed if done is None else closed.join(done, "sale_day", "left_anti"), f"{out}/closed", batch_id)
        if batch_id == stop_in_batch:
            raise S.StopRequested(f"stopped in batch {batch_id}")

    S.run_until_caught_up(S.arriving_files(spark, source, FILES_PER_TRIGGER), on_batch, f"{out}/checkpoint")
    return lateness.day_totals(S.read_appended(spark, f"{out}/days"))


def stream_landing_drops(
    spark: SparkSession, source: str, out_dir: str | None = None, stop_in_batch: int | None = 1, files_per_trigger: int = 24
) -> DataFrame:
    """Run the whole job once per arriving landing drop, surviving a stop and restart.

    A drop is processed by the batch in which the last of its three files arrives. Until then
    its lines wait in ``<out>/waiting``, where each batch leaves what the next one must
    know. Usable drops get their CSV outputs in a folder of their own under ``<out>/outputs``,
    and every drop's outcome goes to ``<out>/outcomes``. A failed drop writes no outputs, and
    files that come again for a processed drop are ignored. Drops that still wait when
    all files are read are returned as read errors, but are processed if the rest arrives later.
    """
    out = _out(spark, out_dir, "stream-drops")
    outcomes, waiting, checkpoint = f"{out}/outcomes", f"{out}/waiting", f"{out}/checkpoint"
    last_batch = 0

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_batch
        last_batch = batch_id
        lines = batch
        if batch_id:
            done = S.read_appended(spark, outcomes, before=batch_id).select("drop_id")
            lines = lines.unionByName(spark.read.parquet(f"{waiting}/batch={batch_id - 1}")).join(done, "drop_id", "left_anti")
        arrived = F.count_distinct(F.when(F.col("file_name").isin(*landing.DROP_FILES), F.col("file_name")))
        complete = lines.groupBy("drop_id").agg((arrived == len(landing.DROP_FILES)).alias("complete"))
        # The lines are stored first: the per-drop job reads them many times.
        staged = f"{out}/staged/batch={batch_id}"
        lines.join(complete, "drop_id").write.mode("overwrite").parquet(staged)
        S.append_batch_folder(spark.read.parquet(staged).filter("NOT complete").drop("complete"), waiting, batch_id)
        ready = spark.read.parquet(staged).filter("complete").drop("complete")
        files, enriched, failures = landing_jobs.clean_drops(landing.landing_lines(ready))
        S.append_batch_folder(landing_jobs.drop_outcomes(files, enriched, failures), outcomes, batch_id)
        ok = spark.read.parquet(f"{outcomes}/batch={batch_id}").filter(F.col("status") == "ok").select("drop_id")
        landing_jobs.write_drop_outputs(enriched.join(ok, "drop_id", "left_semi"), f"{out}/outputs")
        if stop_in_batch is not None and batch_id == stop_in_batch:
            raise S.StopRequested(f"stopped in batch {batch_id}")

    def run() -> None:
        S.run_until_caught_up(S.arriving_files(spark, source, files_per_trigger), on_batch, checkpoint)

    try:
        run()
    except S.StopRequested:
        stop_in_batch = None
        run()
    processed = S.read_appended(spark, outcomes)
    left = spark.read.parquet(f"{waiting}/batch={last_batch}").select("drop_id").distinct()
    return processed.unionByName(left.withColumn("status", F.lit("read_error")), allowMissingColumns=True)


# Reference SQL (DuckDB dialect) for the final sinks: once every arrival has
# been processed, each streaming job equals a batch query over the tables.
STREAM_ENRICHED_APPEND_SQL = MERGE_AND_ENRICH_SQL

STREAM_DAILY_SALES_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT CAST(sale_date AS DATE) AS sale_day, count(*) AS sale_count, CAST(sum(total_amount) AS BIGINT) AS total_amount
FROM enriched GROUP BY 1"""

STREAM_CLOSED_DAYS_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
r AS (SELECT CAST(received_at AS DATE) AS batch, CAST(sale_date AS DATE) AS sale_day, total_amount FROM enriched),
b AS (SELECT batch, max(sale_day) AS bmax FROM r GROUP BY batch),
w AS (
    SELECT b1.batch, max(b2.bmax) - INTERVAL 7 DAY AS wm
    FROM b b1 LEFT JOIN b b2 ON b2.batch < b1.batch
    GROUP BY b1.batch
),
j AS (SELECT r.*, coalesce(r.sale_day < w.wm, false) AS late FROM r LEFT JOIN w ON r.batch IS NOT DISTINCT FROM w.batch)
SELECT sale_day, count(*) FILTER (WHERE NOT late) AS sale_count,
       CAST(sum(total_amount) FILTER (WHERE NOT late) AS BIGINT) AS total_amount,
       count(*) FILTER (WHERE late) AS late_rows
FROM j GROUP BY sale_day HAVING count(*) FILTER (WHERE NOT late) > 0"""

STREAM_CUSTOMER_TOTALS_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT customer_id, count(*) AS purchase_count, CAST(sum(total_amount) AS BIGINT) AS total_amount, max(sale_date) AS last_sale
FROM enriched GROUP BY 1"""

STREAM_REJECT_COUNTS_SQL = """
WITH c AS (
    SELECT CAST(received_at AS DATE) AS received_day,
           quantity IS NOT NULL AND NOT isnan(quantity) AND sale_date IS NOT NULL
             AND discount_rate IS NOT NULL AND NOT isnan(discount_rate) AS complete,
           EXISTS (SELECT 1 FROM customers k WHERE k.customer_id IS NOT DISTINCT FROM s.customer_id)
             AND EXISTS (SELECT 1 FROM products p WHERE p.product_id IS NOT DISTINCT FROM s.product_id) AS known
    FROM purchases s
)
SELECT received_day, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT complete) AS dropped_na,
       count(*) FILTER (WHERE complete AND NOT known) AS dropped_ref,
       count(*) FILTER (WHERE complete AND known) AS rows_out
FROM c GROUP BY 1"""

STREAM_DEDUP_SALES_SQL = """
SELECT sale_id, customer_id, product_id, quantity, sale_date, discount_rate, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC NULLS LAST) AS rn FROM purchases)
WHERE rn = 1"""

STREAM_RESTART_RECOVERY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS rows, CAST(sum(total_amount) AS BIGINT) AS total_amount
FROM enriched GROUP BY 1"""
