"""Compare a Spark result with the same question asked of DuckDB in plain SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["listings", "attendees", "friend_lists", "rsvps", "target_users", "search_log",
          "event_reviews", "social_posts", "box_office", "article_meta", "click_log",
          "organizer_reports", "documents", "benchmark"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(table_dir: str, sql: str) -> pd.DataFrame:
    return duck(table_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        items = v.tolist()
        if not isinstance(items, list):
            return _norm(items)
        return tuple(_norm(x) for x in items)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x)
                                            for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_df, sql_df: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows (columns by name, floats within ``rel``)."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(sql_df.columns), (columns, list(sql_df.columns))
    g, w = _rows(got, columns), _rows(sql_df, columns)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    for a, b in zip(g, w):
        assert _close(a, b, rel), f"Spark row {a} != SQL row {b}"
