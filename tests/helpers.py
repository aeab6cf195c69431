"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    return value


def _sort_key(value, digits: int):
    # Floats sort by their leading digits so that two engines' last-bit
    # differences cannot change the order rows are paired in.
    if isinstance(value, float):
        return (False, f"{value:.{digits}g}")
    if isinstance(value, tuple):
        return (False, tuple(_sort_key(v, digits) for v in value))
    return (value is None, repr(value))


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(v, digits) for v in r))


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=10.0 ** -(digits + 3), abs_tol=10.0 ** -(digits + 3))
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, a, digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, digits: int = 6):
    a, e = normalise(actual, digits), normalise(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not _close(tuple(a), tuple(e), digits):
        bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, digits)][:5]
        raise AssertionError(f"rows differ, first mismatches: {bad}")


def assert_matches_sql(df, con, sql: str, digits: int = 6):
    exp_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == exp_cols, f"columns {df.columns} != {exp_cols}"
    assert_same_rows(spark_rows(df), duck_rows(con, sql), digits)
