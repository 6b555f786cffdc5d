"""Compare a Spark result with an independent DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(round(v, 6)))
    if isinstance(v, float):
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with instants as epoch microseconds."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(_norm(x) if x is not None else None for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    exprs = [
        f'epoch_us("{n}") AS "{n}"' if str(t).startswith("TIMESTAMP WITH TIME ZONE") else f'"{n}"'
        for n, t in zip(names, rel.types)
    ]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(x) if x is not None else None for x in r) for r in rows]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert that ``df`` and the DuckDB ``sql`` return the same multiset of
    rows under the same column names; returns the row count."""
    con = duck(data_dir)
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    got = spark_rows(df)
    got = sorted((tuple(r[i] for i in keep) for r in got), key=_key)
    expected = sorted((tuple(r[i] for i in keep) for r in expected), key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, f"\nspark:  {a}\nduckdb: {b}"
    return len(got)
