"""Order-free comparison of a Spark result with the expected rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ["listings", "ticker_renames", "quote_responses", "price_history", "history_dump", "store_runs", "store_writes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


class Result:
    """Rows of a DuckDB query as Python values (NULL stays None, NaN stays NaN)."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duckdb_result(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    try:
        cur = con.execute(sql)
        columns = [d[0] for d in cur.description]
        return Result(columns, cur.fetchall())
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v + 0.0, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = []
    for r in records:
        vals = []
        for c in columns:
            v = r[c]
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def duck_rows(result: Result, columns) -> list[tuple]:
    recs = [dict(zip(result.columns, r)) for r in result.rows]
    return rows_of(recs, columns)


def assert_same_rows(spark_df, result: Result) -> None:
    cols = spark_df.columns
    assert list(result.columns) == cols, f"columns differ: spark {cols} vs expected {list(result.columns)}"
    got = spark_rows(spark_df)
    want = duck_rows(result, cols)
    assert len(got) == len(want), f"row count: spark {len(got)} vs expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
