"""Operators on small hand-built rows, checked against brute-force Python answers.

The rows are made up for these tests; they include NULL keys, repeated keys,
NaN numbers and unreadable dates.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from uriage.functions import checks
from uriage.functions import values as V
from uriage.operators import coverage, joins, sketches
from uriage.sources import partitioned

SALES_SCHEMA = "sale_id string, customer_id string, product_id string, quantity double, sale_date string, discount_rate double, received_at timestamp"


def test_round_half_even_and_line_amount(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,), (1.4999,), (None,)], "x double")
    got = [r[0] for r in df.select(V.round_half_even("x")).collect()]
    assert got == [2, 4, 0, 1, None]
    prices = spark.createDataFrame([(100, 3.0, 0.15), (7, 1.0, 0.5), (None, 2.0, 0.0)], "p long, q double, d double")
    amounts = [r[0] for r in prices.select(V.line_amount("p", "q", "d")).collect()]
    # 7 * 1 * 0.5 = 3.5 rounds to the even 4.
    assert amounts == [255, 4, None]


def test_parse_datetime_accepts_both_separators_and_rejects_impossible_dates(spark):
    texts = ["2024-01-05", "2024/01/05 10:11:12", "2024-02-30", "24:00", None, "2024-01-05 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(V.parse_datetime("t")).collect()]
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12), None, None, None, None]


@pytest.mark.parametrize("strategy", [{}, {"max_rows": 0, "hot_fraction": 0.1, "rows_per_bucket": 50}])
def test_lookup_join_equals_brute_force(spark, strategy):
    # One hot key holding most rows, a NULL key and a key missing from the dimension.
    fact_rows = [(f"s{i}", "hot" if i % 4 else f"k{i % 7}") for i in range(400)] + [("sn", None), ("sx", "absent")]
    dim_rows = [("hot", "H"), ("hot", "H2")] + [(f"k{i}", f"K{i}") for i in range(7)] + [(None, "N")]
    fact = spark.createDataFrame(fact_rows, "sale_id string, key string")
    dim = spark.createDataFrame(dim_rows, "key string, label string")
    got = joins.lookup_columns(fact, dim, "key", ["label"], **strategy)
    expected = Counter()
    for sid, k in fact_rows:
        labels = [lab for dk, lab in dim_rows if dk == k]
        for lab in labels or [None]:
            expected[(sid, k, lab)] += 1
    assert Counter(tuple(r) for r in got.select("sale_id", "key", "label").collect()) == expected


def test_unsold_dimension_rows(spark):
    customers = spark.createDataFrame(
        [("c1", "2024-01-02"), ("c2", "2024/01/01"), ("c2", "2023-12-31"), ("c3", None), (None, "bad date")],
        "customer_id string, registered_at string",
    )
    products = spark.createDataFrame(
        [("p1", "A", 10), ("p2", "B", None), ("p2", "A", 5), ("p2", "C", 5), ("p3", "Z", None)],
        "product_id string, category string, unit_price long",
    )
    clean = spark.createDataFrame([("c1", "p1")], "customer_id string, product_id string")
    cust = {r.customer_id: (r.registered_at, r.rows) for r in coverage.customers_without_sales(customers, clean).collect()}
    assert cust == {"c2": (dt.datetime(2023, 12, 31), 2), "c3": (None, 1), None: (None, 1)}
    prod = {r.product_id: tuple(r)[1:] for r in coverage.products_never_sold(products, clean).collect()}
    assert prod == {"p2": ("A", 5, True), "p3": ("Z", None, False)}


def test_heavy_hitters_match_exact_counts(spark):
    keys = ["hot"] * 300 + [f"k{i % 40}" for i in range(700)] + [None] * 20
    df = spark.createDataFrame([(k,) for k in keys], "product_id string")
    got = {r.product_id: r.est_lines for r in sketches.heavy_hitters(df, "product_id", 0.01).collect()}
    exact = Counter(keys)
    n = len(keys)
    assert got == {k: c for k, c in exact.items() if c >= 0.01 * n}


def test_approximate_distinct_and_quantiles_within_bounds(spark):
    rows = [(f"c{i % 900}", dt.datetime(2024, 1, 1 + i % 3), i % 1000) for i in range(6000)]
    df = spark.createDataFrame(rows, "customer_id string, sale_date timestamp_ntz, total_amount long")
    exact = {}
    for c, d, _ in rows:
        exact.setdefault(d.date(), set()).add(c)
    for r in sketches.approx_distinct_customers_per_day(df).collect():
        e = len(exact[r.sale_day])
        assert abs(r.approx_buyers - e) <= max(2, 0.05 * e)
    q = sketches.approx_amount_quantiles(df.withColumn("category", F.lit("x"))).first()
    values = sorted(v for _, _, v in rows)
    n = len(values)
    for p, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
    assert q.lines == n


def test_stratified_sample_is_reproducible_and_sized(spark):
    rows = [(i, "big" if i % 10 else None) for i in range(20000)]
    df = spark.createDataFrame(rows, "id long, category string").repartition(4, "id")
    a = sketches.stratified_sample(df, 0.01, seed=5)
    b = sketches.stratified_sample(df, 0.01, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = Counter(r.category for r in a.collect())
    for stratum, n in Counter(c for _, c in rows).items():
        assert abs(sizes[stratum] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_monthly_table_rerun_replaces_only_its_months(spark, tmp_path):
    rows = [("s1", dt.datetime(2024, 1, 3), 10), ("s2", dt.datetime(2024, 1, 9), 5), ("s3", dt.datetime(2024, 2, 1), 7)]
    df = spark.createDataFrame(rows, "sale_id string, sale_date timestamp_ntz, total_amount long")
    path = str(tmp_path / "monthly")
    partitioned.write_monthly(df, path)
    partitioned.write_monthly(df, path)
    summary = {r.sale_month: (r.rows, r.total_amount) for r in partitioned.monthly_summary(partitioned.read_monthly(spark, path)).collect()}
    assert summary == {"2024-01": (2, 15), "2024-02": (1, 7)}
    february = spark.createDataFrame([("s4", dt.datetime(2024, 2, 20), 1)], df.schema)
    partitioned.write_monthly(february, path)
    summary = {r.sale_month: (r.rows, r.total_amount) for r in partitioned.monthly_summary(partitioned.read_monthly(spark, path)).collect()}
    assert summary == {"2024-01": (2, 15), "2024-02": (1, 1)}


@pytest.mark.parametrize("value", [2.0, 2.9, -2.9])
def test_cast_int_strict_truncates(spark, value):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(V.cast_int_strict("x")).first()[0] == math.trunc(value)


def test_hot_keys_are_looked_for_in_the_counted_table_and_change_no_row(spark):
    fact = spark.createDataFrame([(k, i) for i, k in enumerate(["a"] * 9 + ["b", None])], "k string, i int")
    dim = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    joined = joins.keyed_join(fact, dim, "k", "inner", max_rows=0, rows_per_bucket=2, counted=fact.filter("k = 'a'"))
    assert sorted(r.v for r in joined.collect()) == [1] * 9 + [2, 3]


def test_failures_are_filtered_out_before_a_join_that_they_do_not_need(spark, monkeypatch):
    plans, kind = [], type(spark.range(1))
    aggregate = kind.agg
    monkeypatch.setattr(kind, "agg", lambda df, *c: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or aggregate(df, *c))
    rows = spark.range(5).withColumnRenamed("id", "k")
    with pytest.raises(ValueError, match="too large: 2 row"):
        checks.raise_if_any(rows.join(spark.range(9), F.col("k") == F.col("id")), {"too large": F.col("k") > 2})
    assert plans[0].index("Join") < plans[0].index("> 2")


def test_a_large_dimension_is_joined_plainly_when_no_key_is_hot(spark):
    fact = spark.createDataFrame([(f"k{i % 50}", i) for i in range(200)] + [(None, -1)], "k string, i int")
    dim = spark.createDataFrame([(f"k{i}", i) for i in range(50)] + [(None, 99)], "k string, v int")
    joined = joins.keyed_join(fact, dim, "k", "inner", max_rows=0, rows_per_bucket=100)
    assert "_salt" not in joined._jdf.queryExecution().analyzed().toString()
    assert sorted(r.v for r in joined.collect()) == sorted([i for i in range(50)] * 4 + [99])
