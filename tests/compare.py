"""Order-free comparison of a Spark result with a DuckDB result."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("rate_observations", "rate_series", "load_requests", "rate_payloads", "stage_batches", "orders")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


class Result:
    """Column names and rows of a DuckDB query, NULLs kept as None."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("3ts", v.to_pydatetime())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as dt
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("3ts", pd.Timestamp(v).to_pydatetime())
    if isinstance(v, bool):
        return ("4bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    return ("5str", str(v))


def rows_of(pdf: pd.DataFrame):
    return sorted(tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None))


def close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected, rel=1e-9):
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    g = sorted(tuple(_norm(v) for v in row) for row in spark_df.collect())
    e = sorted(tuple(_norm(v) for v in row) for row in expected.rows)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
