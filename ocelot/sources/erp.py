"""Extracting the staged snapshot from the relational tables of an ERP database.

In the database, invoice lines, payment schedules, requisition lines and
their distributions, and payment history distributions are child tables.
The staged snapshot nests them into their parents (``ap_invoices.lines``,
``ap_invoices.schedules``, ``requisitions.lines[].distribution_ids``,
``ap_payments.invoice_payment_ids``). Children are gathered per parent key
with one aggregation each and joined to the parents; all reads are
partitioned JDBC scans with filters and column lists pushed to the database.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ocelot.schemas import (
    AP_INVOICES,
    AP_PAYMENTS,
    ARCHIVE_REQUIRED,
    INVOICE_LINE,
    PAYMENT_SCHEDULE,
    PO_LINES,
    REQUISITION_LINE,
    REQUISITIONS,
    SOURCE_SCHEMAS,
)
from ocelot.sources import jdbc
from ocelot.sources.staging import extract_snapshot
from ocelot.sources.tables import P2PTables

# Database table of each relational source, by logical name (override per installation).
DEFAULT_TABLES = {
    "po_headers": "PO_HEADERS_ALL",
    "po_header_archive": "PO_HEADERS_ARCHIVE_ALL",
    "po_action_history": "PO_ACTION_HISTORY",
    "po_lines": "PO_LINES_ALL",
    "po_distributions": "PO_DISTRIBUTIONS_ALL",
    "po_distribution_archive": "PO_DISTRIBUTIONS_ARCHIVE_ALL",
    "rcv_transactions": "RCV_TRANSACTIONS",
    "ap_holds": "AP_HOLDS_ALL",
    "ap_approvals": "AP_INV_APRVL_HIST_ALL",
    "ap_invoice_payments": "AP_INVOICE_PAYMENTS_ALL",
    "ap_invoices": "AP_INVOICES_ALL",
    "ap_invoice_lines": "AP_INVOICE_LINES_ALL",
    "ap_payment_schedules": "AP_PAYMENT_SCHEDULES_ALL",
    "requisition_headers": "PO_REQUISITION_HEADERS_ALL",
    "requisition_lines": "PO_REQUISITION_LINES_ALL",
    "req_distributions": "PO_REQ_DISTRIBUTIONS_ALL",
    "ap_payment_history": "AP_PAYMENT_HISTORY_ALL",
    "ap_payment_hist_dists": "AP_PAYMENT_HIST_DISTS",
}

# Column that orders children within their parent, per child table; without it they are ordered by value.
CHILD_ORDER = {
    "ap_invoice_lines": "line_number",
    "ap_payment_schedules": "payment_num",
    "requisition_lines": "line_num",
    "req_distributions": "distribution_num",
    "ap_payment_hist_dists": "dist_num",
}


def _typed(df: DataFrame, field: T.StructField) -> Column:
    # A column the source lacks (extractions often read a few columns only) is a typed null.
    if field.name in df.columns:
        return F.col(field.name).cast(field.dataType).alias(field.name)
    return F.lit(None).cast(field.dataType).alias(field.name)


def _order(children: DataFrame, order_by: str) -> Column:
    return (F.col(order_by) if order_by in children.columns else F.lit(None).cast("long")).alias("_o")


def nest(parent: DataFrame, children: DataFrame, key: str, name: str, element: T.StructType,
         order_by: str) -> DataFrame:
    """Add ``name``: the parent's children as an array of ``element`` structs, ordered by ``order_by``.

    Parents without children get an empty array. The children of a parent
    are gathered by one aggregation on ``key``; element fields the child
    table lacks are null.
    """
    value = F.struct(*[_typed(children, f) for f in element.fields])
    gathered = children.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(_order(children, order_by), value.alias("_v")))).alias("_kids")
    )
    empty = F.array().cast(T.ArrayType(element))
    return (
        parent.join(gathered, key, "left")
        .withColumn(name, F.coalesce(F.transform("_kids", lambda k: k["_v"]), empty))
        .drop("_kids")
    )


def nest_values(parent: DataFrame, children: DataFrame, key: str, name: str, value: str,
                dtype: T.DataType, order_by: str) -> DataFrame:
    """Add ``name``: the children's ``value`` column as an array, ordered by ``order_by``."""
    gathered = children.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(_order(children, order_by), F.col(value).cast(dtype).alias("_v")))).alias("_kids")
    )
    empty = F.array().cast(T.ArrayType(dtype))
    return (
        parent.join(gathered, key, "left")
        .withColumn(name, F.coalesce(F.transform("_kids", lambda k: k["_v"]), empty))
        .drop("_kids")
    )


def _select(df: DataFrame, schema: T.StructType, extra: Sequence[Column] = ()) -> DataFrame:
    return df.select(*[_typed(df, f) for f in schema.fields], *extra)


def assemble(rel: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three nested staged tables from their relational parents and children (lower-case columns)."""
    flat_invoice = T.StructType([f for f in AP_INVOICES.fields if f.name not in ("lines", "schedules")])
    invoices = _select(rel["ap_invoices"], flat_invoice)
    invoices = nest(invoices, rel["ap_invoice_lines"], "invoice_id", "lines", INVOICE_LINE, CHILD_ORDER["ap_invoice_lines"])
    invoices = nest(invoices, rel["ap_payment_schedules"], "invoice_id", "schedules", PAYMENT_SCHEDULE,
                    CHILD_ORDER["ap_payment_schedules"])

    lines = nest_values(rel["requisition_lines"], rel["req_distributions"], "requisition_line_id",
                        "distribution_ids", "distribution_id", T.LongType(), CHILD_ORDER["req_distributions"])
    flat_req = T.StructType([f for f in REQUISITIONS.fields if f.name != "lines"])
    requisitions = nest(_select(rel["requisition_headers"], flat_req), lines, "requisition_header_id", "lines",
                        REQUISITION_LINE, CHILD_ORDER["requisition_lines"])

    flat_pay = T.StructType([f for f in AP_PAYMENTS.fields if f.name != "invoice_payment_ids"])
    payments = nest_values(_select(rel["ap_payment_history"], flat_pay), rel["ap_payment_hist_dists"],
                           "payment_history_id", "invoice_payment_ids", "invoice_payment_id", T.LongType(),
                           CHILD_ORDER["ap_payment_hist_dists"])
    return {
        "ap_invoices": invoices.select(*AP_INVOICES.fieldNames()),
        "requisitions": requisitions.select(*REQUISITIONS.fieldNames()),
        "ap_payments": payments.select(*AP_PAYMENTS.fieldNames()),
    }


def read_relational(spark: SparkSession, url: str, props: Mapping[str, str] | None = None,
                    tables: Mapping[str, str] | None = None,
                    partitions: Mapping[str, tuple[str, int, int, int]] | None = None) -> dict[str, DataFrame]:
    """Read every relational source over JDBC, with lower-case column names.

    The two archives are read with all their catalog columns, restricted in
    the database to revised entities; payment history distributions are read
    only where they name an invoice payment, and order lines only where they name
    the header they come from. ``partitions`` gives, per
    logical name, a numeric column with bounds and a partition count.
    """
    names = {**DEFAULT_TABLES, **(tables or {})}
    parts = dict(partitions or {})
    out: dict[str, DataFrame] = {}
    for logical, db_table in names.items():
        part = parts.get(logical)
        if logical in ARCHIVE_REQUIRED:
            key = ARCHIVE_REQUIRED[logical][0].upper()
            df = jdbc.scan_discovered(spark, url, db_table, key, props=props, partition=part)
        elif logical == "ap_payment_hist_dists":
            df = jdbc.scan_filtered(spark, url, db_table, ["PAYMENT_HISTORY_ID", "INVOICE_PAYMENT_ID"],
                                    "INVOICE_PAYMENT_ID", props=props, partition=part)
        elif logical == "po_lines":
            df = jdbc.scan_filtered(spark, url, db_table, ["PO_HEADER_ID", "FROM_HEADER_ID"], "FROM_HEADER_ID", props=props, partition=part)
        else:
            df = jdbc.scan_table(spark, url, db_table, props=props, partition=part)
        out[logical] = jdbc.lower_case_columns(df)
    return out


def relational_tables(spark: SparkSession, rel: Mapping[str, DataFrame]) -> P2PTables:
    """The staged tables (declared types) from relational frames: the log's twelve, and the order lines if there are any."""
    frames = {name: jdbc.conform(rel[name], name) for name in SOURCE_SCHEMAS
              if name in rel and name not in ("ap_invoices", "requisitions", "ap_payments")}
    frames.update(assemble(rel))
    if "po_lines" in rel:
        frames["po_lines"] = _select(rel["po_lines"], PO_LINES)
    return P2PTables(spark, frames)


def extract_all(spark: SparkSession, url: str, dest: str, props: Mapping[str, str] | None = None,
                tables: Mapping[str, str] | None = None,
                partitions: Mapping[str, tuple[str, int, int, int]] | None = None) -> str:
    """Extract the procure-to-pay snapshot from a database into a new run folder of ``dest``.

    Each table is read once; the staged copy is the source for every later
    transform, so parallel reads that do not share a transaction are not
    mixed with later ones. Returns the committed run folder.
    """
    rel = read_relational(spark, url, props, tables, partitions)
    return extract_snapshot(relational_tables(spark, rel), dest, ("po_lines",))
