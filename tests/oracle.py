"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - _EPOCH
        return ("ts", d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        return ("num", float(f"{float(v):.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.9g}")) if abs(v) < 2**53 else ("int", v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.unix_micros(F.concat(F.col(f.name).cast("string"), F.lit("Z")).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts_cols = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    return Counter(
        tuple(("ts", v) if (i in ts_cols and v is not None) else _norm(v) for i, v in enumerate(r)) for r in rows
    )


def duck_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(data_dir, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
