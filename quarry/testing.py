"""Helpers for checking a job against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``data_dir`` registered as view ``name``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, data_dir: str, sql: str, places: int = 6) -> list[str]:
    """Differences between the rows of ``df`` and of ``sql``, as multisets with doubles rounded."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    got = Counter(tuple(_norm(v, places) for v in row) for row in df.collect())
    exp = Counter(tuple(_norm(v, places) for v in row) for row in expected)
    missing, extra = exp - got, got - exp
    if missing or extra:
        problems.append(f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
                        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
    return problems
