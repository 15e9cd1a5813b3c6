"""Order-insensitive comparison of Spark results with DuckDB or hand-made rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, (list, dict)) else (False, "list", str(x)) for x in row)


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(("" if v is None else str(type(v)), "" if v is None else v)
                                            if not isinstance(v, float) else ("float", v) for v in r))


def assert_same_rows(spark_rows, other_rows, digits: int = 6, rel: float = 1e-9) -> None:
    a = normalized([tuple(r) for r in spark_rows], digits)
    b = normalized([tuple(r) for r in other_rows], digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -digits), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
