"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "class_folders", "video_sources", "image_files", "feature_archives",
    "video_frames", "frame_reviews",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, bool):
        return value
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised_rows(rows, columns):
    out = []
    for r in rows:
        if isinstance(r, dict):
            values = r
        else:
            values = r.asDict() if hasattr(r, "asDict") else dict(zip(columns, r))
        out.append(tuple(_norm(values[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql):
    columns = spark_df.columns
    got = normalised_rows(spark_df.collect(), columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = normalised_rows([dict(zip(names, row)) for row in cur.fetchall()], columns)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
