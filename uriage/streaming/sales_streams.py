"""Streaming versions of the sales job: sales lines arrive as files, results stay current.

Every job reads a folder of arriving files with Spark's file stream source,
processes each micro-batch with the same batch operators as the batch jobs
(``foreachBatch``), and keeps its result in a sink that a re-run batch
rewrites identically:

* append sinks write batch ``n`` to ``<sink>/batch=<n>``, replacing that
  folder if the batch runs again after a failure;
* keyed sinks do the same with the batch's partial result, one row per key, and
  combine the rows of equal keys when they are read.

Progress (which files each batch holds) is in the stream's checkpoint folder,
so a stopped or crashed job restarted on the same checkpoint resumes where it
stopped, and together with the idempotent sinks every line counts once.
Dimension tables are read whole once per batch and joined as in the batch job
(broadcast when their checked size allows).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from uriage.functions.checks import failure_of
from uriage.functions.values import calendar_day
from uriage.operators import audit
from uriage.plans import sales as steps

BatchFn = Callable[[DataFrame, int], None]


class StopRequested(RuntimeError):
    """Raised inside a batch to stop a stream on purpose (a restart drill)."""


def arriving_files(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files under ``source`` (one folder level of arrivals), oldest first."""
    pattern = f"{source.rstrip('/')}/*"
    schema = spark.read.parquet(pattern).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(pattern)
    )


def run_until_caught_up(stream: DataFrame, on_batch: BatchFn, checkpoint: str) -> None:
    """Process every file present now in micro-batches, then stop; re-raise a batch's own error."""
    errors: list[BaseException] = []

    def guarded(batch: DataFrame, batch_id: int) -> None:
        try:
            on_batch(batch, batch_id)
        except BaseException as exc:
            failure = failure_of(exc)
            errors.append(ValueError(failure) if failure else exc)
            raise

    query = (
        stream.writeStream.foreachBatch(guarded)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[-1] from None
        raise


def append_batch_folder(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder of ``sink``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")


def read_appended(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """The rows appended to ``sink``, or only those of batches ``before`` one (None if it is the first)."""
    if before == 0:
        return None
    rows = spark.read.parquet(sink)
    return (rows if before is None else rows.filter(F.col("batch") < before)).drop("batch")


def enriched_batch(batch: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean, enrich and price one batch exactly as the batch job.

    Bad kept rows stop the job that writes the batch, before any of its rows are visible; the stream raises ``ValueError``.
    """
    return steps.clean_and_enrich(batch, customers, products, on_use=True)


def enrich_to_append_sink(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    products: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    files_per_trigger: int = 1,
    stop_in_batch: int | None = None,
) -> None:
    """Append the enriched rows of every arriving sales line to ``sink``.

    ``stop_in_batch`` stops the stream on purpose after that batch's rows are
    written but before the batch is recorded as done, as a crash would.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_folder(enriched_batch(batch, customers, products), sink, batch_id)
        if stop_in_batch is not None and batch_id == stop_in_batch:
            raise StopRequested(f"stopped in batch {batch_id}")

    run_until_caught_up(arriving_files(spark, source, files_per_trigger), on_batch, checkpoint)


def upsert_keyed(
    spark: SparkSession,
    source: str,
    partial: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    *,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Add every batch's ``partial`` result to a keyed sink; returns the sink, read through ``merge``.

    ``partial`` reduces a batch to one row per key; ``merge`` combines rows of
    equal key (sums, maxima, latest version). A batch only writes its own rows.
    """
    run_until_caught_up(
        arriving_files(spark, source, files_per_trigger),
        lambda batch, batch_id: append_batch_folder(partial(batch), sink, batch_id),
        checkpoint,
    )
    return merge(read_appended(spark, sink))


def daily_totals_partial(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(calendar_day("sale_date").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total_amount").cast("long").alias("total_amount")
    )


def daily_totals_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_day").agg(
        F.sum("sale_count").cast("long").alias("sale_count"), F.sum("total_amount").cast("long").alias("total_amount")
    )


def customer_totals_partial(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("total_amount").cast("long").alias("total_amount"),
        F.max("sale_date").alias("last_sale"),
    )


def customer_totals_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.sum("purchase_count").cast("long").alias("purchase_count"),
        F.sum("total_amount").cast("long").alias("total_amount"),
        F.max("last_sale").alias("last_sale"),
    )


def reject_counts_partial(batch: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    c = audit.classify_sales(batch, customers, products)
    known = F.col("_known_customer") & F.col("_known_product")
    return c.groupBy(calendar_day("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("_complete")).alias("dropped_na"),
        F.count_if(F.col("_complete") & ~known).alias("dropped_ref"),
        F.count_if(F.col("_complete") & known).alias("rows_out"),
    )


def reject_counts_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("received_day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows_in", "dropped_na", "dropped_ref", "rows_out")]
    )
