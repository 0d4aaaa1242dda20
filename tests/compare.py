"""Order-insensitive comparison of a job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["chat_messages", "candles", "message_logits", "label_lines", "image_files", "ocr_fragments",
          "coin_symbols"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, base: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(df, sql: str, base: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, want = duck_rows(sql, base)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (f"{sum(got.values())} rows vs {sum(want.values())}; only in job: {list(extra.items())[:2]}; "
            f"only in SQL: {list(missing.items())[:2]}")
