"""Helpers that compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("impression_log", "labeled_lines", "score_requests", "saved_models",
          "run_configs", "admission_rates", "lineitem")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_rows, sql_rows, rel: float = 1e-9, float_key: bool = True):
    """Assert the two multisets of rows match, doubles within ``rel``.

    Rows are matched after sorting on their non-float columns (and rounded
    floats), which is exact for keyed results.
    """
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"

    def k(row):
        return tuple((0, "") if v is None else
                     ((1, f"{v:.6e}") if (isinstance(v, float) and float_key) else
                      (2, "") if isinstance(v, float) else (1, str(v)))
                     for v in row)

    left.sort(key=k)
    right.sort(key=k)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y, rel), f"{a} != {b}"
