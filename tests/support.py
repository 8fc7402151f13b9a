"""Helpers shared by the tests: table folders, DuckDB statements, comparisons."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter

import duckdb

TABLES = ["daily_metrics", "property_sales", "assignments", "assignment_audit",
          "assignment_requests", "assignment_inserts"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if hasattr(v, "is_nan") and hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str) -> None:
    """The DataFrame holds the same multiset of rows as the SQL statement."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    left, right = normalized(s_rows), normalized(d_rows)
    if left != right:
        only_s = list((left - right).items())[:5]
        only_d = list((right - left).items())[:5]
        raise AssertionError(f"rows differ ({sum(left.values())} vs {sum(right.values())});"
                             f" only in spark: {only_s}; only in sql: {only_d}")


def is_sorted(values, key=lambda v: v) -> bool:
    """Ascending order with NULLs first."""
    ks = [(v is not None, key(v) if v is not None else None) for v in values]
    return all(ks[i] <= ks[i + 1] for i in range(len(ks) - 1))


def physical_plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
