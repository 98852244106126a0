"""What cleaning drops and how many rows each stage has, on made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from uriage.plans import audit_jobs

DAY = dt.datetime(2024, 3, 1, 9)
SALES = [
    ("s1", "c1", "p1", 1.0, "2024-03-01", 0.0, DAY),
    ("s2", "c1", "p1", 2.0, "2024-03-02", 0.0, DAY),
    ("s3", "c2", "p2", 1.0, "2024-03-02", 0.1, DAY + dt.timedelta(5)),  # the customer has two rows
    ("s4", "c9", "p1", 1.0, "2024-03-02", 0.0, DAY),  # unknown customer
    ("s5", "c9", "p9", None, "2024-03-02", 0.0, DAY),  # missing value counts before unknown keys
    ("s6", "c1", "p9", 1.0, "2024-03-02", 0.0, DAY),  # unknown product
    ("s6", "c1", "p9", 1.0, "2024-03-02", 0.0, DAY),
    ("s7", None, "p1", 1.0, "2024-03-02", 0.0, DAY),  # no customer row without an id
    ("s8", "c1", "p1", 1.0, None, 0.0, DAY),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "customers": ([("c1", "Aki", None), ("c2", "Bo", "Tokyo"), ("c2", None, "Osaka")], "customer_id string, name string, prefecture string"),
        "products": ([("p1", "Pen", "Office", 100), ("p2", "Cup", None, 300), ("p3", "Mat", "Home", 5)],
                     "product_id string, product_name string, category string, unit_price long"),
        "purchases": (SALES, "sale_id string, customer_id string, product_id string, quantity double, sale_date string, discount_rate double, received_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_reject_counts(spark, folder):
    assert audit_jobs.reject_counts(spark, folder).collect()[0].asDict() == {"rows_in": 9, "dropped_na": 2, "dropped_ref": 4, "rows_out": 3}


def test_rows_of_every_stage(spark, folder):
    found = {r["table_name"]: r["row_count"] for r in audit_jobs.stage_row_counts(spark, folder).collect()}
    assert found == {
        "customers": 3, "products": 3, "sales": 9,
        "sales_enriched": 4,  # s3 once for each row of its customer
        "customer_summary": 2,  # Aki and Bo; a row without a name is in no group
        "category_summary": 1, "daily_sales": 2,
    }


def test_rejected_rows_and_their_reasons(spark, folder, tmp_path):
    rows = audit_jobs.quarantine_rejected_sales(spark, folder, str(tmp_path / "rejects")).collect()
    assert sorted((r["sale_id"], r["reason"]) for r in rows) == [
        ("s4", "unknown_customer"), ("s5", "missing_value"), ("s6", "unknown_product"), ("s6", "unknown_product"),
        ("s7", "unknown_customer"), ("s8", "missing_value"),
    ]


def test_keys_that_no_dimension_has(spark, folder):
    rows = {(r["dimension"], r["key"]): (r["sales"], r["amount_at_risk_rows"]) for r in audit_jobs.orphan_key_report(spark, folder).collect() if r["key"]}
    assert rows == {("customer", "c9"): (2, 1), ("product", "p9"): (3, 2)}
