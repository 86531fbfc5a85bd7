"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["readings", "payloads", "stations", "published_figures", "code_vocabulary", "basin_codes"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _key(v):
    if isinstance(v, float):
        return ("f", "nan") if math.isnan(v) else ("f", round(v, 3))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_key(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _key(a) == _key(b)
    return a == b


def assert_same(df, sql_cols, sql_rows):
    """Spark rows equal SQL rows as bags, floats compared with a tolerance."""
    assert list(df.columns) == list(sql_cols)
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(_key(x) for x in r))
    want = sorted((tuple(r) for r in sql_rows), key=lambda r: tuple(_key(x) for x in r))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} rows"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
