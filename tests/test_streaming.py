"""Streaming jobs on arrival folders built from made-up sale lines.

Three arrival folders are written in turn; the streams must end equal to the
batch answers over all lines, including after a stop inside a batch.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from uriage.plans import sales as steps
from uriage.streaming import jobs, sales_streams

SCHEMA = "sale_id string, customer_id string, product_id string, quantity double, sale_date string, discount_rate double, received_at timestamp_ntz"

ARRIVALS = [
    [("s1", "c1", "p1", 2.0, "2024-05-01", 0.0, dt.datetime(2024, 5, 1, 9)),
     ("s2", "c2", "p1", 1.0, "2024-05-01", 0.5, dt.datetime(2024, 5, 1, 10)),
     ("s3", "c9", "p1", 1.0, "2024-05-01", 0.0, dt.datetime(2024, 5, 1, 11))],
    [("s1", "c1", "p1", 3.0, "2024-05-01", 0.0, dt.datetime(2024, 5, 2, 9)),
     ("s4", "c1", "p1", None, "2024-05-02", 0.0, dt.datetime(2024, 5, 2, 9))],
    [("s5", "c2", "p1", 4.0, "2024-04-20", 0.25, dt.datetime(2024, 5, 3, 9)),
     ("s5", "c2", "p1", 4.0, "2024-04-20", 0.25, dt.datetime(2024, 5, 3, 9))],
]


def _setup(spark, tmp_path):
    source = tmp_path / "arrivals"
    for i, rows in enumerate(ARRIVALS):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(source / f"{i:04d}"))
    tables = tmp_path / "tables"
    spark.createDataFrame([("c1", "A", "Tokyo"), ("c2", "B", "Osaka")], "customer_id string, name string, prefecture string") \
        .write.parquet(str(tables / "customers.parquet"))
    spark.createDataFrame([("p1", "pen", "office", 100)], "product_id string, product_name string, category string, unit_price long") \
        .write.parquet(str(tables / "products.parquet"))
    return str(source), str(tables)


def _kept():
    out = []
    for rows in ARRIVALS:
        for sid, cust, prod, qty, day, disc, rec in rows:
            if qty is not None and cust in ("c1", "c2"):
                out.append((sid, cust, dt.date.fromisoformat(day), round(100 * int(qty) * (1 - disc)), rec.date()))
    return out


def test_daily_totals_and_restart_match_batch_answers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    source, tables = _setup(spark, tmp_path)
    daily = {r.sale_day: (r.sale_count, r.total_amount)
             for r in jobs.stream_daily_sales(spark, source, tables, str(tmp_path / "daily")).collect()}
    expected = defaultdict(lambda: [0, 0])
    for _, _, day, amount, _ in _kept():
        expected[day][0] += 1
        expected[day][1] += amount
    assert daily == {d: tuple(v) for d, v in expected.items()}
    restarted = {r.received_day: (r.rows, r.total_amount)
                 for r in jobs.stream_restart_recovery(spark, source, tables, str(tmp_path / "restart"), stop_in_batch=1).collect()}
    by_arrival = defaultdict(lambda: [0, 0])
    for _, _, _, amount, rec in _kept():
        by_arrival[rec][0] += 1
        by_arrival[rec][1] += amount
    assert restarted == {d: tuple(v) for d, v in by_arrival.items()}


def test_dedup_keeps_latest_version_and_repeats_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    source, _ = _setup(spark, tmp_path)
    got = {r.sale_id: r.quantity for r in jobs.stream_dedup_sales(spark, source, str(tmp_path / "dedup")).collect()}
    assert got == {"s1": 3.0, "s2": 1.0, "s3": 1.0, "s4": None, "s5": 4.0}


def test_kept_row_without_price_stops_the_stream_with_value_error(spark, tmp_path):
    source, tables = _setup(spark, tmp_path)
    products = spark.createDataFrame([("p1", "pen", "office", None)], "product_id string, product_name string, category string, unit_price long")
    customers = spark.read.parquet(f"{tables}/customers.parquet")
    try:
        sales_streams.enrich_to_append_sink(spark, source, customers, products, str(tmp_path / "sink"), str(tmp_path / "ck"))
    except ValueError as exc:
        assert "price" in str(exc)
    else:
        raise AssertionError("expected ValueError")


def test_a_batch_is_checked_and_written_in_one_pass_and_a_bad_one_leaves_no_rows(spark, tmp_path, monkeypatch):
    source, tables = _setup(spark, tmp_path)
    monkeypatch.setattr(steps, "raise_if_any", lambda *_: pytest.fail("a pass of its own"))
    assert jobs.stream_enriched_append(spark, source, tables, str(tmp_path / "good")).count() == len(_kept())
    bad = [("s9", "c1", "p1", 1.0, "soon", 0.0, dt.datetime(2024, 5, 4, 9))]
    spark.createDataFrame(bad, SCHEMA).coalesce(1).write.parquet(f"{source}/0009")
    with pytest.raises(ValueError, match="sale_date unreadable"):
        jobs.stream_enriched_append(spark, source, tables, str(tmp_path / "good"))
    assert sales_streams.read_appended(spark, str(tmp_path / "good" / "sink")).count() == len(_kept())


# Received day, sale day and quantity of made-up lines; the allowance is seven days.
RECEIVED = [
    [(1, "2024-05-01", 1), (1, "2024-04-01", 1)],  # nothing is late on the first day
    [(2, "2024-04-24", 2), (2, "2024-04-23", 1), (2, "2024-05-20", 1)],  # closed before 24 April
    [(2, "2024-04-25", 1), (3, "2024-05-12", 1), (3, "2024-05-13", 5)],  # more of day 2; then closed before 13 May
    [(4, "2024-05-13", 1), (4, "2024-05-01", 1), (4, "2024-04-23", 1)],
]


def test_days_close_behind_the_watermark_also_after_a_stop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    _, tables = _setup(spark, tmp_path)
    source, out = tmp_path / "received", str(tmp_path / "closing")
    for i, lines in enumerate(RECEIVED):
        rows = [(f"s{i}{k}", "c1", "p1", float(n), day, 0.0, dt.datetime(2024, 5, d, 9)) for k, (d, day, n) in enumerate(lines)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(source / f"{i:04d}"))
    with pytest.raises(sales_streams.StopRequested):
        jobs.stream_closed_days(spark, str(source), tables, out, stop_in_batch=2)
    found = {str(r.sale_day): tuple(r)[1:] for r in jobs.stream_closed_days(spark, str(source), tables, out).collect()}
    assert found == {
        "2024-05-01": (1, 100, 1), "2024-04-01": (1, 100, 0), "2024-04-24": (1, 200, 0), "2024-04-25": (1, 100, 0),
        "2024-05-20": (1, 100, 0), "2024-05-13": (2, 600, 0),
    }
    closed = spark.read.parquet(f"{out}/closed").collect()
    assert {(r.batch, str(r.sale_day), r.total_amount) for r in closed} == {
        (1, "2024-04-01", 100), (2, "2024-04-24", 200), (2, "2024-04-25", 100), (2, "2024-05-01", 100)
    }


def _drop(spark, path, drop_id, files):
    """Writes made-up CSV files of a drop as one arrival."""
    text = {
        "customers.csv": ["customer_id,name,email,age,prefecture", "C1,Aki,,30,Tokyo"],
        "products.csv": ["product_id,product_name,category,unit_price", "P1,Pen,Office,100"],
        "sales.csv": ["sale_id,customer_id,product_id,quantity,sale_date,discount_rate", "S1,C1,P1,2,2024-05-01,0"],
    }
    rows = [(drop_id, f, n, line) for f in files for n, line in enumerate(text[f], 1)]
    spark.createDataFrame(rows, "drop_id string, file_name string, line_no int, line string").coalesce(1).write.parquet(str(path))


def test_a_drop_that_arrives_in_parts_is_processed_once_when_it_is_complete(spark, tmp_path):
    source, out = tmp_path / "drops", tmp_path / "out"
    names = ["customers.csv", "products.csv", "sales.csv"]
    _drop(spark, source / "0", "d1", names[:1])
    _drop(spark, source / "1", "d2", names)
    _drop(spark, source / "2", "d1", names[1:])
    _drop(spark, source / "3", "d3", names[:2])
    _drop(spark, source / "4", "d2", names)  # comes again
    found = jobs.stream_landing_drops(spark, str(source), str(out), stop_in_batch=2, files_per_trigger=1).collect()
    assert sorted(map(tuple, found)) == [("d1", "ok", 1, 200), ("d2", "ok", 1, 200), ("d3", "read_error", None, None)]
    assert sorted(p.name for p in (out / "outputs").iterdir() if p.is_dir()) == ["drop_id=d1", "drop_id=d2"]
    assert len([p for p in (out / "outputs" / "drop_id=d1").iterdir() if p.is_dir()]) == 4
    _drop(spark, source / "5", "d3", names[2:])
    found = jobs.stream_landing_drops(spark, str(source), str(out), stop_in_batch=None).collect()
    assert ("d3", "ok", 1, 200) in map(tuple, found) and len(found) == 3
