"""Which sale lines come too late to count, when days are closed after an allowance.

Lines are judged by the day on which they were received. The watermark in force on that
day is the latest sale day among everything received on earlier days, less the
allowance; a line of a sale day before it is late. All tables here have one row per
day of receipt and sale day, so they stay small however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uriage.functions.values import calendar_day


def received_totals(enriched: DataFrame) -> DataFrame:
    """``received_day, sale_day, lines, amount`` of enriched sale lines."""
    days = [calendar_day("received_at").alias("received_day"), calendar_day("sale_date").alias("sale_day")]
    return enriched.groupBy(*days).agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast("long").alias("amount"))


def watermarks(totals: DataFrame, allowance: int) -> DataFrame:
    """``day, watermark`` for each day of receipt; no watermark on the first. Lines without one come last."""
    earlier = Window.orderBy(F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, -1)
    latest = totals.groupBy(F.col("received_day").alias("day")).agg(F.max("sale_day").alias("latest"))
    return latest.select("day", F.date_sub(F.max("latest").over(earlier), allowance).alias("watermark"))


def judged(totals: DataFrame, before: DataFrame | None, allowance: int) -> DataFrame:
    """``totals`` with ``late``, given the totals of all that was received ``before``."""
    everything = totals if before is None else totals.unionByName(before.select(totals.columns))
    marks = watermarks(everything, allowance)
    return totals.join(marks, F.col("received_day").eqNullSafe(F.col("day")), "left").select(
        *totals.columns, F.coalesce(F.col("sale_day") < F.col("watermark"), F.lit(False)).alias("late")
    )


def day_totals(rows: DataFrame) -> DataFrame:
    """``sale_day, sale_count, total_amount, late_rows`` of judged totals, for days with a line in time."""
    in_time = lambda c: F.coalesce(F.sum(F.when(~F.col("late"), F.col(c))), F.lit(0)).cast("long")
    late = F.coalesce(F.sum(F.when(F.col("late"), F.col("lines"))), F.lit(0)).cast("long")
    return rows.groupBy("sale_day").agg(
        in_time("lines").alias("sale_count"), in_time("amount").alias("total_amount"), late.alias("late_rows")
    ).filter("sale_count > 0")


def closed_days(rows: DataFrame, allowance: int) -> DataFrame:
    """Totals of the days that no line can join any more: those before the watermark of the newest day of receipt."""
    newest = watermarks(rows, allowance).agg(F.max("watermark")).scalar()
    return day_totals(rows).filter(F.col("sale_day") < newest).drop("late_rows")
