"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "po_headers", "po_header_archive", "po_action_history", "po_distributions", "po_distribution_archive",
    "requisitions", "rcv_transactions", "ap_invoices", "ap_holds", "ap_approvals", "ap_invoice_payments",
    "ap_payments", "po_lines", "src_documents", "src_document_lines", "src_req_distributions",
)


def normalize(v):
    """A hashable, type-neutral form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def spark_bag(df) -> Counter:
    return Counter(normalize(tuple(r)) for r in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return Counter(normalize(tuple(r)) for r in con.sql(sql).fetchall())


def duck_connection(folder: str):
    """A DuckDB connection with every source table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def bag_diff(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nreference-only {sum((b - a).values())}: {only_b}"
