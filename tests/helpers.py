"""Comparison of Spark results with DuckDB results, order-free."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def same_rows(spark_rows, duck_rows) -> bool:
    return normalized(spark_rows) == normalized(duck_rows)


def assert_same(spark_df, con, sql):
    got = spark_df.collect()
    rel = con.sql(sql)
    exp = rel.fetchall()
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    g, e = normalized(got), normalized(exp)
    assert g == e, (len(g), len(e), [r for r in g if r not in set(e)][:3], [r for r in e if r not in set(g)][:3])
