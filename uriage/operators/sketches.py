"""Approximate answers that stay cheap over the full sales history.

Each operator keeps a fixed-size summary per group (a HyperLogLog++ sketch, a
quantile digest, or one counter per product), merges summaries map-side and
shuffles only the summaries, so memory does not grow with the rows of a group
and a group holding a third of all rows costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.functions.values import calendar_day
from uriage.sources.scratch import ensure_checkpoint_dir

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile digest: rank error at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_day(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per calendar day of ``sale_date``: estimated distinct buying customers."""
    return (
        clean.withColumn("sale_day", calendar_day("sale_date"))
        .filter(F.col("sale_day").isNotNull())
        .groupBy("sale_day")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_buyers"))
    )


def approx_amount_quantiles(
    enriched: DataFrame,
    group: str = "category",
    value: str = "total_amount",
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per ``group``: row count and approximate quantiles of ``value`` named ``p50``, ``p90``…"""
    names = [f"p{round(p * 100)}" for p in probabilities]
    q = enriched.filter(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("_q"),
    )
    return q.select(group, "lines", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def heavy_hitters(clean: DataFrame, key: str = "product_id", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their line counts.

    One scan: per-key counters are combined map-side (memory bounded by the
    distinct keys of a partition, spilled by the hash aggregate if needed) and
    stored once in the checkpoint folder; the total is the sum of those
    counters, so the rows themselves are read a single time.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("est_lines")).checkpoint()
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.filter(F.col("est_lines") >= F.lit(min_share * total)).select(key, F.col("est_lines").cast("long"))


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17, by: Sequence[str] | None = None) -> DataFrame:
    """A Bernoulli sample of ``fraction`` of every stratum, reproducible for a seed.

    Every row is kept independently with probability ``fraction``, so each
    stratum (NULL included) contributes Binomial(n, fraction) rows without a
    per-stratum sort or a driver-side list of strata; a stratum holding most
    rows is sampled in parallel like any other. The draw is a hash of the seed
    and the row's values, so it stays the same however the rows are partitioned;
    rows equal in every column are kept or left together. With ``by`` only those columns decide. If
    they come from one table of a join, Spark draws before it joins and shuffles no more than the sample.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in by or df.columns]), 11) / F.lit(float(1 << 53))
    return df.filter(draw < F.lit(fraction))
