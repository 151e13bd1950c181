"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from flowlens.session import build_session

TABLES = ("flow_records", "flow_messages", "model_scores")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "flowlens-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.driver.memory": "4g", "spark.sql.adaptive.coalescePartitions.enabled": "true"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-test-ckpt-"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="flowlens-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("bin", bytes(v).hex())
    if v is None:
        return ("null",)
    return ("s", str(v))


def _sort_part(k):
    if k[0] == "f":
        return ("f", "" if math.isinf(k[1]) else f"{k[1]:.6g}", k[1] if math.isinf(k[1]) else 0.0)
    return (k[0], str(k[1:]), 0.0)


def _sort_key(row):
    return tuple(_sort_part(k) for k in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel, abs_) for p, q in zip(a[1], b[1]))
    return a == b


def rows_match(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-9):
    """Compare two row multisets after normalising types; returns a message or ''."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return f"row count differs: spark {len(left)} vs sql {len(right)}"
    if all(all(_close(a, b, rel, abs_) for a, b in zip(x, y)) for x, y in zip(left, right)):
        return ""
    if len(left) > 3000:
        bad = next((x, y) for x, y in zip(left, right) if not all(_close(a, b, rel, abs_) for a, b in zip(x, y)))
        return f"first differing rows: spark {bad[0]} vs sql {bad[1]}"
    # Rounded floats can still order near-equal rows differently; match greedily.
    unmatched = list(right)
    for row in left:
        for i, cand in enumerate(unmatched):
            if all(_close(a, b, rel, abs_) for a, b in zip(row, cand)):
                unmatched.pop(i)
                break
        else:
            return f"spark row without a match: {row}"
    return ""


def compare_with_sql(spark_df, sql: str, folder: str, rel=1e-9, abs_=1e-9):
    columns = spark_df.columns
    spark_rows = spark_df.collect()
    con = duck(folder)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert duck_cols == columns, f"columns differ: {columns} vs {duck_cols}"
    msg = rows_match(spark_rows, duck_rows, columns, rel, abs_)
    assert not msg, msg
    return spark_rows
