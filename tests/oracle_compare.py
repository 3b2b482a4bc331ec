"""Compare a Spark result with the same result computed by DuckDB.

Rows are compared as multisets, independent of order. Floating values are
compared with a relative tolerance; arrays and structs are compared element
by element.
"""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = (
    "movie_ratings", "movies", "links", "movie_metadata", "personal_ratings", "activity",
    "topic_records", "flights", "retail_lines", "stay_listings", "transport_nodes",
    "transport_edges",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of the folder as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, name + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, rel: float = 1e-6) -> str | None:
    """None when the two row sets agree, else a short description of the first difference."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if not close(x, y, rel):
            return f"first differing row: spark {x} vs duckdb {y}"
    return None


def run_sql(data_dir: str, sql: str):
    con = duckdb_over(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
