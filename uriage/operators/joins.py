"""Referential joins between a fact table and its dimensions.

Key semantics follow the sales job rather than SQL: a NULL key matches a NULL
key (``eqNullSafe``, which still plans as an equi-join), keys compare as exact
values, and a text key never equals a numeric one.

Join strategy, chosen per call:

* A dimension whose projected size is *checked* to be small (one aggregate of its rows
  and bytes) is broadcast, so the fact side is never shuffled.
* Otherwise the join is a shuffle join salted on hot keys: keys holding at
  least ``hot_fraction`` of the fact rows, and more than one task should take, are
  looked for once, each hot key's fact rows are spread over
  ``ceil(rows / rows_per_bucket)`` buckets by a content hash (deterministic,
  so a lost task recomputes the same buckets), and only the dimension rows of
  hot keys are replicated once per bucket. A key holding a third of all rows
  then no longer lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uriage.functions.checks import check_key_types, require_columns

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
HOT_FRACTION = 0.001
ROWS_PER_BUCKET = 2_000_000
HASH_SLOTS = 1 << 16


def _approx_row_bytes(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of data.

    Runs one aggregate, which sends a single row per partition.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_approx_row_bytes(df)).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def _hot_keys(fact: DataFrame, key: str, hot_fraction: float, rows_per_bucket: int) -> DataFrame | None:
    """Keys with at least ``hot_fraction`` of the fact rows that need several buckets, and how many; None without any.

    Rows are counted by a hash of the key first, which shuffles next to nothing. Keys are
    counted only where that finds more rows than one bucket takes.
    """
    slot = F.xxhash64(key).bitwiseAND(HASH_SLOTS - 1)
    slots = fact.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    full = F.collect_list(F.when(F.col("n") > rows_per_bucket, F.col("slot")))
    total, crowded = slots.agg(F.sum("n"), full).first()
    if not crowded:
        return None
    counts = fact.filter(slot.isin(crowded)).groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.filter((F.col("_n") > rows_per_bucket) & (F.col("_n") >= total * hot_fraction)).select(
        "_hot_key", F.ceil(F.col("_n") / F.lit(rows_per_bucket)).cast("int").alias("_buckets")
    )
    found = hot.collect()  # at most one for each ``rows_per_bucket`` rows
    return fact.sparkSession.createDataFrame(found, hot.schema) if found else None


def _salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str,
    hot_fraction: float,
    rows_per_bucket: int,
    counted: DataFrame,
) -> DataFrame:
    """Shuffle join of ``fact`` with ``dim`` on ``key`` whose hot keys are spread over buckets."""
    hot = _hot_keys(counted, key, hot_fraction, rows_per_bucket)
    if hot is None:
        d = dim.withColumnRenamed(key, "_dim_key")
        return fact.join(d, fact[key].eqNullSafe(d["_dim_key"]), how).drop("_dim_key")
    hot = F.broadcast(hot)
    fact_cols = fact.columns
    f = fact.join(hot, fact[key].eqNullSafe(hot["_hot_key"]), "left")
    f = f.withColumn(
        "_salt",
        F.when(
            F.col("_buckets").isNotNull(),
            F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.col("_buckets")),
        ).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot_key", "_buckets")
    d = dim.join(hot, dim[key].eqNullSafe(hot["_hot_key"]), "left")
    d = d.withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - 1)).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop("_hot_key", "_buckets")
    d = d.withColumnRenamed(key, "_dim_key")
    d = d.withColumnRenamed("_salt", "_dim_salt")
    cond = f[key].eqNullSafe(d["_dim_key"]) & (f["_salt"] == d["_dim_salt"])
    return f.join(d, cond, how).drop("_dim_key", "_salt", "_dim_salt")


def keyed_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str,
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
    hot_fraction: float = HOT_FRACTION,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Null-safe equi-join of ``fact`` with ``dim`` on ``key``; ``how`` is left, inner, left_semi or left_anti.

    The result keeps ``fact``'s columns in order, then ``dim``'s other
    columns (none for a semi join). ``dim`` must carry no column of ``fact``
    except ``key``. Hot keys are looked for in ``counted``: the table that ``fact`` was made from,
    if working out ``fact`` once more would take joins. It decides how rows are dealt, not the result.
    """
    if how in ("left_semi", "left_anti"):
        dim = dim.select(key)
    if fits_broadcast(dim, max_rows, max_bytes):
        d = F.broadcast(dim.withColumnRenamed(key, "_dim_key"))
        return fact.join(d, fact[key].eqNullSafe(d["_dim_key"]), how).drop("_dim_key")
    if how in ("left_semi", "left_anti"):
        dim = dim.distinct()
    return _salted_join(fact, dim, key, how, hot_fraction, rows_per_bucket, fact if counted is None else counted)


def distinct_keys(dim: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` in ``dim``; a NULL key gives one NULL row."""
    require_columns(dim, [key], "dimension")
    return dim.select(key).distinct()


def semi_join_fk(fact: DataFrame, references: Sequence[tuple[DataFrame, str]], **strategy) -> DataFrame:
    """Keep the fact rows whose every reference key exists in its dimension.

    ``references`` lists ``(dimension, key)`` pairs. A row is kept once, as
    often as it occurs in ``fact``, however often its key repeats in a
    dimension.
    """
    out = fact
    for dim, key in references:
        require_columns(fact, [key], "fact")
        require_columns(dim, [key], "dimension")
        check_key_types(fact, dim, key)
        out = keyed_join(out, dim.select(key), key, "left_semi", **{"counted": fact, **strategy})
    return out


def lookup_columns(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], how: str = "left", **strategy) -> DataFrame:
    """Attach ``columns`` of ``dim`` to ``fact`` by ``key``, one output row per match.

    With ``how="left"`` unmatched fact rows stay, with NULL attributes; a key
    present k times in ``dim`` yields k rows. Fact columns keep their order;
    an attribute whose name the fact already has is suffixed ``_y`` and the
    fact's own column ``_x``.
    """
    require_columns(fact, [key], "fact")
    require_columns(dim, [key, *columns], "dimension")
    check_key_types(fact, dim, key)
    clashes = [c for c in columns if c in fact.columns and c != key]
    f = fact
    for c in clashes:
        f = f.withColumnRenamed(c, f"{c}_x")
    d = dim.select(key, *[F.col(c).alias(f"{c}_y" if c in clashes else c) for c in columns])
    return keyed_join(f, d, key, how, **strategy)


def flag_known(fact: DataFrame, dim: DataFrame, key: str, flag: str, **strategy) -> DataFrame:
    """``fact`` with a boolean ``flag``: does its ``key`` exist in ``dim``? Never multiplies rows."""
    require_columns(fact, [key], "fact")
    require_columns(dim, [key], "dimension")
    check_key_types(fact, dim, key)
    keys = dim.select(key).distinct().withColumn(flag, F.lit(True))
    return keyed_join(fact, keys, key, "left", **strategy).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
