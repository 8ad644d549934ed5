"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "feed_files", "product_feed", "stock_event_feed", "companies", "brand_dim", "brand_crosswalk",
    "category_dim", "category_crosswalk", "list_items", "attr_crosswalk", "attr_definitions", "cleanse_policies",
    "synonyms", "column_rules", "master_records", "master_attrs",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {str(k): _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if seq and all(isinstance(x, tuple) and not hasattr(x, "asDict") and len(x) == 2 for x in seq):
            return {str(k): _norm(x) for k, x in seq}
        return [_norm(x) for x in seq]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def canonical_rows(rows, columns) -> list[str]:
    out = []
    for r in rows:
        out.append(json.dumps([_norm(r[c]) for c in columns], sort_keys=True, ensure_ascii=False, default=str))
    return sorted(out)


def spark_rows(df) -> tuple[list[str], list[str]]:
    cols = df.columns
    return cols, canonical_rows(df.collect(), cols)


def duck_rows(pdf: pd.DataFrame, columns: list[str]) -> list[str]:
    recs = pdf.to_dict("records")
    return canonical_rows(recs, columns)


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; otherwise a short description of the difference."""
    cols, a = spark_rows(spark_df)
    pdf = duckdb_result(root, sql)
    if list(pdf.columns) != cols:
        return f"columns differ: spark {cols} vs sql {list(pdf.columns)}"
    b = duck_rows(pdf, cols)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows spark={len(a)} sql={len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"
