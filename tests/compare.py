"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ["landed_postings", "posting_messages", "board_responses", "board_registry", "skill_aliases",
                  "candidate_profiles", "job_enrichment", "job_fit", "posting_pages", "profile_fit"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return norm_value(v.tolist())
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """(same, message) comparing column names and rows; row order only when ``ordered``."""
    s_rows = norm_rows(spark_df.collect())
    rel = con.sql(sql)
    d_cols = rel.columns
    d_rows = norm_rows(rel.fetchall())
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {spark_df.columns} vs {d_cols}"
    a, b = (s_rows, d_rows) if ordered else (sorted(s_rows, key=_key), sorted(d_rows, key=_key))
    if a == b:
        return True, f"{len(a)} rows equal"
    only_s = [r for r in a if r not in b][:3]
    only_d = [r for r in b if r not in a][:3]
    return False, f"{len(a)} vs {len(b)} rows; spark-only {only_s}; duckdb-only {only_d}"
