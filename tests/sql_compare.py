"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ["image_scan", "object_listing", "local_files", "transfer_log", "digit_samples",
          "embeddings", "documents"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_same(spark_df, data_dir, sql):
    got = normalised(spark_df.collect())
    want = normalised(duckdb_rows(data_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
