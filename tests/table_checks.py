"""Compare query results with DuckDB and with expected rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("tree_surveys", "survey_lines", "inspections", "town_areas", "dashboard_filters")


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def norm(v, places: int = 9):
    """Comparable form of a value: rounded floats, NaN as a token, rows as tuples."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return sorted(got, key=sort_key) == sorted(want, key=sort_key)
