"""The test tables as views of an in-process DuckDB, for comparing jobs with their reference SQL."""

from __future__ import annotations

import os

import duckdb

TABLES = ("customers", "products", "purchases", "sale_channels", "inbound_csv")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
