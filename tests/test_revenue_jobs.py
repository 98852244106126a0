"""Revenue over time, between runs and by channel. All sale lines are made up; answers are worked out plainly."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sql_views import duck
from uriage.operators import propensity, restatement
from uriage.plans import revenue_jobs

SCHEMA = "sale_id string, customer_id string, product_id string, quantity double, sale_date string, discount_rate double, received_at timestamp_ntz"
PRICES = {"p1": [100], "p2": [30, 20, 20]}
CUSTOMERS = ["c1", "c2", "c2"]


def _dims(spark):
    customers = spark.createDataFrame([(c, f"n{i}", None) for i, c in enumerate(CUSTOMERS)], "customer_id string, name string, prefecture string")
    products = spark.createDataFrame([(p, "x", "y", n) for p, prices in PRICES.items() for n in prices],
                                     "product_id string, product_name string, category string, unit_price long")
    return customers, products


def _lines(seed: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for sale in range(150):
        for _ in range(draw.randint(1, 3)):
            row = (
                f"s{sale}", draw.choice(["c1", "c2", "c9"]), draw.choice(["p1", "p2"]), draw.choice([1.0, 2.0, 5.0, None]),
                f"2024-0{draw.randint(1, 3)}-{draw.randint(1, 28):02}", 0.0, dt.datetime(2024, draw.randint(1, 5), draw.randint(1, 28), draw.randint(0, 23)),
            )
            rows += [row] * draw.choice([1, 1, 2])
    return rows


def _enriched(rows, customers=CUSTOMERS, prices=PRICES):
    """``(row, amount)`` for every match of a kept line."""
    return [(r, int(r[3]) * price) for r in rows if r[3] is not None for c in customers if c == r[1] for price in prices[r[2]]]


def _latest(rows):
    found = {}
    for r in rows:
        if r[0] not in found or r[6] > found[r[0]][6]:
            found[r[0]] = r
    return found


def test_months_as_closed_and_as_they_are_now(spark):
    rows = _lines(1)
    found = restatement.month_close_restatement(spark.createDataFrame(rows, SCHEMA), *_dims(spark)).collect()
    now = _enriched(_latest(rows).values())
    expected = {}
    for month in (1, 2, 3):
        end, name = dt.datetime(2024, month + 1, 1), f"2024-0{month}"
        known = _latest([r for r in rows if r[6] < end])
        amount = lambda pairs: sum(a for r, a in pairs if r[4].startswith(name))
        closed, current = amount(_enriched(known.values())), amount(now)
        late = amount([(r, a) for r, a in now if r[0] not in known])
        expected[name] = (closed, late, current - closed - late, current)
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert all(late and correction for _, late, correction, _ in expected.values())


def test_each_step_of_the_reconciliation_equals_a_run_of_its_own(spark):
    rows = _lines(2)
    found = restatement.revenue_reconciliation(spark.createDataFrame(rows, SCHEMA), *_dims(spark)).orderBy("step").collect()
    latest, single = _latest(rows).values(), {p: [min(n)] for p, n in PRICES.items()}
    runs = [_enriched(rows), _enriched(set(rows)), _enriched(latest), _enriched(latest, ["c1", "c2"]), _enriched(latest, ["c1", "c2"], single)]
    totals = [sum(a for _, a in run) for run in runs]
    assert [tuple(r) for r in found] == [
        (i + 1, name, len(runs[i]), totals[i], totals[i] - totals[i - 1] if i else None) for i, name in enumerate(restatement.STEPS)
    ]


def test_no_sales_give_zeros_and_a_missing_price_is_an_error(spark):
    customers, products = _dims(spark)
    none = restatement.revenue_reconciliation(spark.createDataFrame([], SCHEMA), customers, products).collect()
    assert [(r.enriched_rows, r.total_amount) for r in none] == [(0, 0)] * 5
    priceless = products.withColumn("unit_price", F.lit(None).cast("long"))
    with pytest.raises(ValueError, match="price"):
        restatement.revenue_reconciliation(spark.createDataFrame(_lines(3), SCHEMA), customers, priceless)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_propensity_beats_the_best_score_for_everyone(spark, data_root, size):
    rows = revenue_jobs.purchase_propensity(spark, f"{data_root}/{size}").collect()
    share = sum(r.bought for r in rows) / len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score - r.bought) ** 2 for r in rows) / len(rows) <= share * (1 - share)


def test_purchases_in_the_held_out_days_change_no_score(spark):
    draw = random.Random(6)
    start = dt.date(2024, 1, 1)
    rows = [(f"c{c}", start + dt.timedelta(draw.randint(0, 200))) for c in range(80) for _ in range(draw.randint(1, 1 + c // 4))]
    end = [("c0", start + dt.timedelta(230))]
    held_out = [(f"c{c}", start + dt.timedelta(201 + c % 30)) for c in range(1, 80, 2)]
    frame = lambda r: spark.createDataFrame([(c, dt.datetime(d.year, d.month, d.day, 5)) for c, d in r], "customer_id string, sale_date timestamp_ntz")
    without, with_them = ({r.customer_id: r for r in propensity.purchase_propensity(frame(r)).collect()} for r in (rows + end, rows + end + held_out))
    assert {c: r.score for c, r in without.items()} == pytest.approx({c: r.score for c, r in with_them.items()})
    assert [c for c, r in without.items() if r.bought] == ["c0"] and sum(r.bought for r in with_them.values()) == 41
    assert {r.score for r in propensity.purchase_propensity(frame([("a", start), *[("b", start + dt.timedelta(40))]])).collect()} == {0.5}
    assert propensity.purchase_propensity(frame([])).collect() == []


@pytest.mark.parametrize("name", ["revenue_by_channel", "repeat_purchase_rate", "revenue_reconciliation"])
def test_jobs_equal_their_sql(spark, small_dir, name):
    expected = duck(small_dir).execute(getattr(revenue_jobs, f"{name.upper()}_SQL")).fetchall()
    found = getattr(revenue_jobs, name)(spark, small_dir).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
