"""Audits of payments: the controls that were still open when an invoice was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.operators.events import gate
from ocelot.plans.p2p import approval_rows, goods_receipt_events, invoice_lines, object_key, payment_events
from ocelot.session import written
from ocelot.sources.tables import P2PTables

APPROVED = ("INVOICE APPROVED", "INVOICE WFAPPROVED", "INVOICE MANUALLY APPROVED")


def payment_control_breaches(t: P2PTables) -> DataFrame:
    """One row per created payment, invoice it pays and control that the invoice did not pass by then.

    ``HELD``: a hold was placed and not yet released. ``NOT RECEIVED``: none of the
    invoice's orders had a goods receipt; invoices without orders need none.
    ``NOT APPROVED``: no approval yet; a later rejection does not undo one.
    Receipts and approvals count from the first, so each is reduced to one time
    per order or invoice before it is joined.
    Columns: payment_history_id, invoice_id, control and paid_ts.
    """
    created = payment_events(t).where(F.col("activity") == "PAYMENT CREATED")
    paid = written(
        created.select(object_key("payment_objs", F.get("payment_objs", F.lit(0))).alias("payment_history_id"),
                       F.explode("invoice_objs").alias("invoice"), F.col("ts").alias("paid_ts"))
        .select("payment_history_id", object_key("invoice_objs", F.col("invoice")).alias("invoice_id"), "paid_ts")
        .distinct()
    )

    holds = t["ap_holds"].select(
        F.col("invoice_id").alias("held_id"), "hold_date",
        F.when(F.col("release_lookup_code").isNotNull(), F.col("last_update_date")).alias("released"),
        F.col("release_lookup_code").isNull().alias("open"),
    ).distinct()
    while_held = (F.col("invoice_id") == F.col("held_id")) & (F.col("hold_date") <= F.col("paid_ts")) & (F.col("open") | (F.col("released") > F.col("paid_ts")))
    held = paid.join(holds, while_held, "left_semi").withColumn("control", F.lit("HELD"))

    first_receipts = (
        goods_receipt_events(t)
        .groupBy(object_key("order_objs", F.get("order_objs", F.lit(0))).alias("po_header_id"))
        .agg(F.min("ts").alias("received_ts"))
    )
    received = (
        invoice_lines(t).distinct().join(first_receipts, "po_header_id", "left")
        .groupBy("invoice_id").agg(F.min("received_ts").alias("received_ts")).withColumn("ordered", F.lit(True))
    )
    approved = (
        gate(approval_rows(t["ap_approvals"])).where(F.col("activity").isin(*APPROVED))
        .groupBy("invoice_id").agg(F.min("ts").alias("approved_ts"))
    )

    def missing(since: str):
        return F.col(since).isNull() | (F.col(since) > F.col("paid_ts"))

    controls = F.array_compact(F.array(
        F.when(F.col("ordered") & missing("received_ts"), F.lit("NOT RECEIVED")),
        F.when(missing("approved_ts"), F.lit("NOT APPROVED")),
    ))
    early = paid.join(received, "invoice_id", "left").join(approved, "invoice_id", "left").withColumn("control", F.explode(controls))
    columns = ("payment_history_id", "invoice_id", "control", "paid_ts")
    return held.select(*columns).unionByName(early.select(*columns))
