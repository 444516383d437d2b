"""Helpers to compare a Spark result with DuckDB over the same landed tables."""

import datetime
import decimal

import duckdb

LANDED = ["payment", "rental", "renter", "address", "city", "country", "staff", "film", "film_actor",
          "film_category", "inventory", "exchange_rate", "actor", "category", "language", "store"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows(records) -> list:
    return sorted([tuple(_norm(v) for v in r) for r in records], key=_key)


def assert_same(df, con, sql):
    rel = con.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = rows(rel.fetchall())
    assert df.columns == expected_cols
    got = rows(df.collect())
    assert len(got) == len(expected)
    assert got == expected
