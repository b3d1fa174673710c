"""Shared test helpers: DuckDB views over a table folder and result comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ["auctions", "daily_bars", "listed_bars", "monthly_revenue", "filings", "statement_cells", "synonyms",
          "investor_flows", "margin_balances", "index_bars", "feed_payloads", "html_pages", "statement_pages"]

SQL_DIR = Path(__file__).resolve().parents[1] / "pitforge" / "plans" / "sql"


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(got: list[tuple], want: list[tuple], key: int, rel: float = 1e-9, label: str = "") -> None:
    """Order-insensitive comparison keyed on the first ``key`` columns."""
    g = {tuple(r[:key]): r for r in got}
    w = {tuple(r[:key]): r for r in want}
    assert len(g) == len(got), f"{label}: duplicate keys in result"
    missing, extra = set(w) - set(g), set(g) - set(w)
    assert not missing and not extra, f"{label}: missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    bad = []
    for k, row in w.items():
        other = g[k]
        for i, (a, b) in enumerate(zip(other, row)):
            if not _close(a, b, rel):
                bad.append((k, i, a, b))
    assert not bad, f"{label}: {len(bad)} mismatches, e.g. {bad[:5]}"


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, label: str = "") -> None:
    """Multiset comparison for results without a key (duplicates count)."""
    def norm(row):
        return tuple(("~", round(float(_norm(v)), 9)) if isinstance(_norm(v), float) else ("=", _norm(v))
                     for v in row)
    g, w = sorted(map(norm, got), key=repr), sorted(map(norm, want), key=repr)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{label}: {len(bad)} differing rows, e.g. {bad[:3]}"
