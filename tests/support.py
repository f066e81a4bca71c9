"""Shared test helpers: data location, DuckDB views over the input tables and row-set comparison."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_tol=1e-9):
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {ra} / {rb}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                        f"{c}: {x} vs {y} in {ra} / {rb}"
            else:
                if isinstance(x, bool) or isinstance(y, bool):
                    assert bool(x) == bool(y), f"{c}: {x} vs {y}"
                else:
                    assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
