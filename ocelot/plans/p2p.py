"""Procure-to-pay event extractors and the flat event log.

Each extractor takes the source tables (:class:`~ocelot.sources.tables.P2PTables`)
and returns flat events: ``activity``, ``ts`` and one sorted, distinct id list
per object type. Rows with a null activity or time are dropped unless
``gate=False``, which the before-cleaning activity report uses.

Events that share a link table are unioned before the link is attached, so
the default log joins the order-vendor table once and the invoice-order
table once, however many extractors need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ocelot.functions.columns import (
    activity_label,
    deadline_time,
    object_ref,
    ref_list,
    try_parse_dmy,
    try_parse_time,
)
from ocelot.operators.changes import attribute_changes, change_labels, diff_revisions, revised_entities, state_at
from ocelot.operators.events import frequent_activities, gate, project_events, union_events
from ocelot.operators.graphs import reachable
from ocelot.operators.links import (
    attach_objects,
    bridge_links,
    collect_links,
    distinct_keys,
    first_link,
    last_link,
    link_pairs,
    restrict_to_referenced,
)
from ocelot.schemas import (
    DISTR_TYPE,
    DISTRIBUTION_IGNORED,
    HEADER_IGNORED,
    OBJECT_TYPES,
    PREFIX,
    SCHEDULE_DATE_FIELDS,
)
from ocelot.session import written
from ocelot.sources.tables import P2PTables

EXTENDED_TYPES = OBJECT_TYPES + (DISTR_TYPE,)


def object_key(object_type: str, ref: Column) -> Column:
    """The number in an object id of the given type."""
    return F.substr(ref, F.lit(len(PREFIX[object_type]) + 1)).cast("bigint")


# ---------------------------------------------------------------- link tables


def invoice_lines(t: P2PTables) -> DataFrame:
    """``(invoice_id, po_header_id)`` for every invoice line naming an order; repeats stay."""
    return (
        t["ap_invoices"]
        .select("invoice_id", F.explode("lines").alias("line"))
        .select("invoice_id", F.col("line.po_header_id").alias("po_header_id"))
        .where(F.col("invoice_id").isNotNull() & F.col("po_header_id").isNotNull())
    )


def invoiced_orders(t: P2PTables) -> DataFrame:
    """The distinct orders some invoice line names, whether or not the order exists."""
    return distinct_keys(invoice_lines(t), "po_header_id")


def invoice_orders(t: P2PTables) -> DataFrame:
    """``(invoice_id, order_objs)``: the distinct orders on each invoice's lines."""
    return collect_links(invoice_lines(t), "invoice_id", "po_header_id", PREFIX["order_objs"], "order_objs")


def order_vendors(t: P2PTables) -> DataFrame:
    """``(po_header_id, vendor_objs)``: the distinct vendors on each order's header rows."""
    return collect_links(t["po_headers"], "po_header_id", "vendor_id", PREFIX["vendor_objs"], "vendor_objs")


def payment_dists(t: P2PTables) -> DataFrame:
    """``(payment_history_id, invoice_payment_id)``: one row per non-null distribution element."""
    return (
        t["ap_payments"]
        .select("payment_history_id", F.explode("invoice_payment_ids").alias("invoice_payment_id"))
        .where(F.col("invoice_payment_id").isNotNull())
    )


def payment_invoice_payments(t: P2PTables) -> DataFrame:
    """``(payment_history_id, invpay_objs)``: the distinct invoice payments, known or not."""
    return collect_links(payment_dists(t), "payment_history_id", "invoice_payment_id",
                         PREFIX["invpay_objs"], "invpay_objs")


def invoice_payment_invoices(t: P2PTables) -> DataFrame:
    """``(invoice_payment_id, invoice_objs)``: the distinct invoices each invoice payment pays."""
    return collect_links(t["ap_invoice_payments"], "invoice_payment_id", "invoice_id",
                         PREFIX["invoice_objs"], "invoice_objs")


def payment_invoices(t: P2PTables) -> DataFrame:
    """``(payment_history_id, invoice_objs)``: invoices reached through the invoice payments.

    Empty for a payment whose distribution elements are all unknown.
    """
    return bridge_links(payment_dists(t), "payment_history_id", "invoice_payment_id",
                        t["ap_invoice_payments"], "invoice_id", PREFIX["invoice_objs"], "invoice_objs")


def receipts(t: P2PTables) -> DataFrame:
    """Receiving rows of type ``RECEIVE`` (exact) with an order, requisition line and creation time."""
    return t["rcv_transactions"].where(
        (F.col("transaction_type") == "RECEIVE")
        & F.col("po_header_id").isNotNull()
        & F.col("requisition_line_id").isNotNull()
        & F.col("creation_date").isNotNull()
    )


def requisition_line_last_order(t: P2PTables) -> DataFrame:
    """``(requisition_line_id, po_header_id)``: the order of each line's latest receipt."""
    return last_link(receipts(t), "requisition_line_id", "po_header_id", "creation_date")


def distribution_first_order(t: P2PTables) -> DataFrame:
    """``(po_distribution_id, po_header_id)``: the order of the earliest-created stored row."""
    return first_link(t["po_distributions"], "po_distribution_id", "po_header_id", "creation_date")


def requisition_order_paths(t: P2PTables) -> DataFrame:
    """One row per path requisition -> line -> requisition distribution -> order distribution.

    Repeated paths repeat; null ids match nothing; unmatched lines give none.
    """
    req_dists = (
        t["requisitions"]
        .select("requisition_header_id", "creation_date", F.explode("lines").alias("line"))
        .select(
            "requisition_header_id",
            "creation_date",
            F.col("line.requisition_line_id").alias("requisition_line_id"),
            F.explode("line.distribution_ids").alias("distribution_id"),
        )
        .where(F.col("distribution_id").isNotNull())
    )
    po_dists = t["po_distributions"].select(
        F.col("req_distribution_id").alias("distribution_id"), "po_distribution_id", "po_header_id"
    )
    return req_dists.join(po_dists, "distribution_id", "inner").select(
        "requisition_header_id", "requisition_line_id", "distribution_id", "po_distribution_id",
        "po_header_id", "creation_date",
    )


def originating_lines(t: P2PTables) -> DataFrame:
    """``(po_header_id, from_header_id)`` of every order line copied or released from a header."""
    return link_pairs(t["po_lines"], "po_header_id", "from_header_id")


def order_origins(lines: DataFrame) -> DataFrame:
    """Each other header that an order originates from, directly or through others, and over how few links."""
    found = reachable(lines.toDF("source", "target"))
    return found.toDF("po_header_id", "origin_header_id", "links")


# ---------------------------------------------------------------- order events


def order_action_rows(t: P2PTables, po_only: bool = False) -> DataFrame:
    """Workflow actions on invoiced orders as events keyed by order, before the vendor link."""
    actions = restrict_to_referenced(t["po_action_history"], "object_id", invoice_lines(t), "po_header_id")
    if po_only:
        actions = actions.where(F.col("object_type_code") != "REQUISITION")
    return project_events(
        actions.withColumn("po_header_id", F.col("object_id")),
        activity_label(F.col("object_type_code"), F.col("action_code")),
        F.col("creation_date"),
        {"order_objs": ref_list(PREFIX["order_objs"], "object_id")},
        keep=("po_header_id",),
    )


def header_revision_diffs(t: P2PTables) -> DataFrame:
    """Field-level differences between consecutive revisions of revised order headers."""
    return diff_revisions(t["po_header_archive"], "po_header_id", HEADER_IGNORED)


def distribution_revision_diffs(t: P2PTables) -> DataFrame:
    """Field-level differences between consecutive revisions of revised order distributions."""
    return diff_revisions(t["po_distribution_archive"], "po_distribution_id", DISTRIBUTION_IGNORED)


def order_attribute_changes(t: P2PTables, diffs: DataFrame | None = None) -> DataFrame:
    """Order change history: one row per changed field, without minimum support.

    ``diffs`` may hold already computed header diffs, to skip recomputing them.
    """
    diffs = header_revision_diffs(t) if diffs is None else diffs
    return attribute_changes(diffs, "po_header_id", "ORDER_OBJS", PREFIX["order_objs"])


def order_state_at(t: P2PTables, at: str, diffs: DataFrame | None = None) -> DataFrame:
    """Each order's compared header fields as of the time ``at``, replayed through its changes."""
    diffs = header_revision_diffs(t) if diffs is None else diffs
    return state_at(t["po_header_archive"], diffs, "po_header_id", HEADER_IGNORED, at)


def failed_replays(t: P2PTables, diffs: DataFrame) -> DataFrame:
    """The orders whose state after all changes differs from their last archived revision: key, replayed and archived state."""
    replayed = order_state_at(t, "9999-12-31 23:59:59", diffs)
    state = F.struct(*[c for c in replayed.columns if c != "po_header_id"])
    archived = t["po_header_archive"].groupBy("po_header_id").agg(F.max_by(state, "revision_num").alias("archived"))
    both = replayed.select("po_header_id", state.alias("replayed")).join(archived, "po_header_id", "left")
    return both.where(~F.col("replayed").eqNullSafe(F.col("archived")))


def distribution_attribute_changes(t: P2PTables) -> DataFrame:
    """Distribution change history: one row per changed field."""
    return attribute_changes(distribution_revision_diffs(t), "po_distribution_id", "DISTR_OBJS", PREFIX["distr_objs"])


def change_label_support(t: P2PTables, min_count: int = 2) -> DataFrame:
    """Support of each order change label and whether it reaches ``min_count``."""
    return (
        change_labels(header_revision_diffs(t).where(F.col("ts").isNotNull()))
        .groupBy("activity")
        .agg(F.count(F.lit(1)).alias("changes"))
        .withColumn("kept", F.col("changes") >= min_count)
    )


def frequent_changes(diffs: DataFrame, min_count: int = 2) -> DataFrame:
    """The dated header diffs whose label occurs at least ``min_count`` times, with the label as ``activity``."""
    return frequent_activities(change_labels(diffs.where(F.col("ts").isNotNull())), min_count)


def order_change_rows(kept: DataFrame) -> DataFrame:
    """Labelled header diffs as events keyed by order, before the vendor link."""
    return project_events(
        kept,
        F.col("activity"),
        F.col("ts"),
        {"order_objs": ref_list(PREFIX["order_objs"], "po_header_id")},
        keep=("po_header_id",),
    )


def with_vendors(rows: DataFrame, links: DataFrame, do_gate: bool) -> DataFrame:
    """Events keyed by order with the order's vendors added."""
    return attach_objects(gate(rows, do_gate), links, "po_header_id", "vendor_objs")


def order_action_events(t: P2PTables, gate_nulls: bool = True, po_only: bool = False) -> DataFrame:
    """Workflow actions on invoiced orders, linked to the order and its vendors.

    An action matches by ``object_id`` alone, so a requisition action whose id
    collides with an invoiced order counts, unless ``po_only``.
    """
    return with_vendors(order_action_rows(t, po_only), order_vendors(t), gate_nulls)


def order_change_events(t: P2PTables, min_count: int = 2, gate_nulls: bool = True,
                        diffs: DataFrame | None = None) -> DataFrame:
    """Changed header revisions named ``Changed <F1>+<F2>...``, kept for labels seen ``min_count`` times.

    ``diffs`` may hold already computed header diffs (they are read twice:
    for the label support and for the events).
    """
    diffs = header_revision_diffs(t) if diffs is None else diffs
    return with_vendors(order_change_rows(frequent_changes(diffs, min_count)), order_vendors(t), gate_nulls)


def goods_receipt_events(t: P2PTables, gate_nulls: bool = True) -> DataFrame:
    """One ``GOODS RECEIPT`` per receiving row of type ``RECEIVE`` that names an order."""
    rcv = t["rcv_transactions"].where(
        (F.col("transaction_type") == "RECEIVE") & F.col("po_header_id").isNotNull()
    )
    return gate(
        project_events(rcv, F.lit("GOODS RECEIPT"), F.col("creation_date"),
                       {"order_objs": ref_list(PREFIX["order_objs"], "po_header_id")}),
        gate_nulls,
    )


def requisition_events(t: P2PTables, gate_nulls: bool = True) -> DataFrame:
    """One ``CREATE PURCHASE REQUISITION`` per requisition-to-order path (repeats kept)."""
    paths = requisition_order_paths(t)
    return gate(
        project_events(
            paths,
            F.lit("CREATE PURCHASE REQUISITION"),
            F.col("creation_date"),
            {
                "req_objs": ref_list(PREFIX["req_objs"], "requisition_header_id"),
                "order_objs": ref_list(PREFIX["order_objs"], "po_header_id"),
            },
        ),
        gate_nulls,
    )


def requisition_events_distinct(t: P2PTables) -> DataFrame:
    """Requisition events with identical events collapsed to one."""
    return requisition_events(t).distinct()


def requisition_events_via_receipts(t: P2PTables) -> DataFrame:
    """One requisition event per line that receiving links to an order (its latest receipt)."""
    lines = t["requisitions"].select(
        "requisition_header_id", "creation_date", F.explode("lines").alias("line")
    ).select("requisition_header_id", "creation_date", F.col("line.requisition_line_id").alias("requisition_line_id"))
    assigned = lines.join(requisition_line_last_order(t), "requisition_line_id", "inner")
    return gate(
        project_events(
            assigned,
            F.lit("CREATE PURCHASE REQUISITION"),
            F.col("creation_date"),
            {
                "req_objs": ref_list(PREFIX["req_objs"], "requisition_header_id"),
                "order_objs": ref_list(PREFIX["order_objs"], "po_header_id"),
            },
        )
    )


# ---------------------------------------------------------------- invoice events


def _invoice_created_rows(t: P2PTables) -> DataFrame:
    return project_events(
        t["ap_invoices"], F.lit("INVOICE CREATED"), F.col("creation_date"),
        {
            "invoice_objs": ref_list(PREFIX["invoice_objs"], "invoice_id"),
            "vendor_objs": ref_list(PREFIX["vendor_objs"], "vendor_id"),
        },
        keep=("invoice_id",),
    )


def _invoice_hold_rows(t: P2PTables) -> DataFrame:
    return project_events(
        t["ap_holds"], F.lit("INVOICE HELD"), F.col("hold_date"),
        {"invoice_objs": ref_list(PREFIX["invoice_objs"], "invoice_id")},
        keep=("invoice_id",),
    )


def _invoice_release_rows(t: P2PTables) -> DataFrame:
    released = t["ap_holds"].where(F.col("release_lookup_code").isNotNull())
    return project_events(
        released, F.lit("INVOICE RELEASED"), F.col("last_update_date"),
        {"invoice_objs": ref_list(PREFIX["invoice_objs"], "invoice_id")},
        keep=("invoice_id",),
    )


def approval_rows(approvals: DataFrame) -> DataFrame:
    """Approval responses as events keyed by invoice, before the order link."""
    return project_events(
        approvals, activity_label(F.lit("INVOICE"), F.col("response")), F.col("last_update_date"),
        {"invoice_objs": ref_list(PREFIX["invoice_objs"], "invoice_id")},
        keep=("invoice_id",),
    )


def invoice_rows(t: P2PTables) -> DataFrame:
    """Invoice creations, holds, releases and approvals as events keyed by invoice, before the order link."""
    return bag_union([_invoice_created_rows(t), _invoice_hold_rows(t), _invoice_release_rows(t), approval_rows(t["ap_approvals"])])


def with_orders(rows: DataFrame, links: DataFrame, do_gate: bool) -> DataFrame:
    """Events keyed by invoice with the invoice's orders added."""
    return attach_objects(gate(rows, do_gate), links, "invoice_id", "order_objs")


def invoice_created_events(t: P2PTables, gate_nulls: bool = True) -> DataFrame:
    """One ``INVOICE CREATED`` per invoice, linked to it, its own vendor and its orders."""
    return with_orders(_invoice_created_rows(t), invoice_orders(t), gate_nulls)


def invoice_hold_events(t: P2PTables, gate_nulls: bool = True) -> DataFrame:
    """One ``INVOICE HELD`` per hold, released or not, linked to the invoice and its orders."""
    return with_orders(_invoice_hold_rows(t), invoice_orders(t), gate_nulls)


def invoice_release_events(t: P2PTables, gate_nulls: bool = True) -> DataFrame:
    """One ``INVOICE RELEASED`` per hold with a release code, linked to the invoice and its orders."""
    return with_orders(_invoice_release_rows(t), invoice_orders(t), gate_nulls)


def invoice_approval_events(t: P2PTables, gate_nulls: bool = True) -> DataFrame:
    """One ``INVOICE <response>`` per approval row, linked to the invoice and its orders."""
    return with_orders(approval_rows(t["ap_approvals"]), invoice_orders(t), gate_nulls)


def schedule_dates(t: P2PTables) -> DataFrame:
    """``(invoice_id, field, text)``: one row per schedule element and date field, text as stored."""
    stacked = ", ".join(f"'{f.upper()}', s.{f}" for f in SCHEDULE_DATE_FIELDS)
    return (
        t["ap_invoices"]
        .select("invoice_id", F.explode("schedules").alias("s"))
        .select("invoice_id", F.expr(f"stack({len(SCHEDULE_DATE_FIELDS)}, {stacked}) as (field, text)"))
    )


def invoice_deadline_events(t: P2PTables, accept_dmy: bool = False, gate_nulls: bool = True) -> DataFrame:
    """Due and discount dates as events at the end of their day, linked to the invoice.

    Dates parse by :func:`try_parse_time`; with ``accept_dmy`` also ``DD-MON-YY``.
    Unparseable text gives no event.
    """
    parsed = try_parse_time("text")
    if accept_dmy:
        parsed = F.coalesce(parsed, try_parse_dmy("text"))
    dates = schedule_dates(t).withColumn("at", parsed).where(F.col("at").isNotNull())
    return gate(
        project_events(
            dates, F.concat(F.lit("INVOICE "), F.col("field")), deadline_time("at"),
            {"invoice_objs": ref_list(PREFIX["invoice_objs"], "invoice_id")},
        ),
        gate_nulls,
    )


def schedule_date_quality(t: P2PTables) -> DataFrame:
    """Per schedule date field: values present, values that parse, and the rest."""
    counts = (
        schedule_dates(t)
        .groupBy("field")
        .agg(
            F.count("text").alias("present"),
            F.count(try_parse_time("text")).alias("parsed"),
        )
    )
    names = t.spark.createDataFrame([(f.upper(),) for f in SCHEDULE_DATE_FIELDS], "field string")
    return (
        names.join(counts, "field", "left")
        .select(
            "field",
            F.coalesce("present", F.lit(0)).alias("present"),
            F.coalesce("parsed", F.lit(0)).alias("parsed"),
        )
        .withColumn("unparseable", F.col("present") - F.col("parsed"))
    )


# ---------------------------------------------------------------- payment events


def payment_rows(payments: DataFrame) -> DataFrame:
    """Payment history rows as events keyed by payment, with their own invoice payments.

    The invoice payments come from the row's own distribution list, so they
    need no join: every distinct non-null element, known or not.
    """
    invpays = F.transform(F.col("invoice_payment_ids"), lambda x: object_ref(PREFIX["invpay_objs"], x))
    return project_events(
        payments, F.col("transaction_type"), F.col("creation_date"),
        {
            "payment_objs": ref_list(PREFIX["payment_objs"], "payment_history_id"),
            "invpay_objs": invpays,
        },
        keep=("payment_history_id",),
    )


def payment_events(t: P2PTables, gate_nulls: bool = True, links: DataFrame | None = None) -> DataFrame:
    """One event per payment history row, linked to the payment, its invoice payments and invoices.

    Invoices are reached through the invoice payments the row names; unknown
    invoice payments add none. ``links`` may hold the already computed :func:`payment_invoices`.
    """
    links = payment_invoices(t) if links is None else links
    return attach_objects(gate(payment_rows(t["ap_payments"]), gate_nulls), links, "payment_history_id", "invoice_objs")


def payment_reversal_events(t: P2PTables, gate_nulls: bool = True) -> DataFrame:
    """One ``INVOICE REVERSED`` per reversing invoice payment, linked to both invoice payments."""
    rev = t["ap_invoice_payments"].where(F.col("reversal_inv_pmt_id").isNotNull())
    ids = F.array(object_ref(PREFIX["invpay_objs"], "reversal_inv_pmt_id"),
                  object_ref(PREFIX["invpay_objs"], "invoice_payment_id"))
    return gate(
        project_events(rev, F.lit("INVOICE REVERSED"), F.col("last_update_date"), {"invpay_objs": ids}),
        gate_nulls,
    )


def invoice_deadlines_met(t: P2PTables) -> DataFrame:
    """Each deadline event with the time of the invoice's first payment event and whether that was in time.

    Without a payment both are null. Repeated deadlines stay.
    """
    paid = (
        payment_events(t)
        .select(F.explode("invoice_objs").alias("invoice"), "ts")
        .groupBy("invoice")
        .agg(F.min("ts").alias("paid_ts"))
    )
    deadlines = invoice_deadline_events(t).select(
        F.get("invoice_objs", F.lit(0)).alias("invoice"), F.col("activity").alias("deadline"), F.col("ts").alias("deadline_ts")
    )
    return deadlines.join(paid, "invoice", "left").select(
        object_key("invoice_objs", F.col("invoice")).alias("invoice_id"), "deadline", "deadline_ts", "paid_ts", (F.col("paid_ts") <= F.col("deadline_ts")).alias("met")
    )


# ---------------------------------------------------------------- opt-in distribution events


def distribution_events(t: P2PTables) -> DataFrame:
    """One ``ORDER DISTRIBUTION`` per order distribution, linked to it and its order."""
    return gate(
        project_events(
            t["po_distributions"], F.lit("ORDER DISTRIBUTION"), F.col("last_update_date"),
            {
                DISTR_TYPE: ref_list(PREFIX[DISTR_TYPE], "po_distribution_id"),
                "order_objs": ref_list(PREFIX["order_objs"], "po_header_id"),
            },
            object_types=EXTENDED_TYPES,
        )
    )


def distribution_change_events(t: P2PTables, min_count: int = 2, diffs: DataFrame | None = None) -> DataFrame:
    """Changed distribution revisions, kept for labels seen ``min_count`` times, linked to the order."""
    diffs = distribution_revision_diffs(t) if diffs is None else diffs
    labelled = change_labels(diffs.where(F.col("ts").isNotNull()))
    kept = frequent_activities(labelled, min_count)
    rows = project_events(
        kept, F.col("activity"), F.col("ts"),
        {DISTR_TYPE: ref_list(PREFIX[DISTR_TYPE], "po_distribution_id")},
        object_types=EXTENDED_TYPES,
        keep=("po_distribution_id",),
    )
    orders = distribution_first_order(t).select(
        "po_distribution_id",
        F.array(object_ref(PREFIX["order_objs"], "po_header_id")).alias("order_objs"),
    )
    return attach_objects(rows.drop("order_objs"), orders, "po_distribution_id", "order_objs").select(
        "activity", "ts", *EXTENDED_TYPES
    )


# ---------------------------------------------------------------- the flat log


def flat_event_log(t: P2PTables, gate_nulls: bool = True, min_count: int = 2,
                   po_only: bool = False, accept_dmy: bool = False,
                   header_diffs: DataFrame | None = None) -> DataFrame:
    """The default flat log: the bag union of the eleven default extractors.

    Order actions and order changes share one vendor join; the four invoice
    extractors share one invoice-order join. ``header_diffs`` may hold the
    header revision diffs when the caller has already materialized them.
    The link tables are written first: Spark then knows their size, and can
    split the events of an order that has very many, which it cannot while
    the other side of the join is still being aggregated.
    """
    diffs = header_revision_diffs(t) if header_diffs is None else header_diffs
    changes = order_change_rows(frequent_changes(diffs, min_count))
    orders = with_vendors(bag_union([order_action_rows(t, po_only), changes]), written(order_vendors(t)), gate_nulls)
    invoices = with_orders(invoice_rows(t), written(invoice_orders(t)), gate_nulls)
    return union_events(
        orders,
        goods_receipt_events(t, gate_nulls),
        requisition_events(t, gate_nulls),
        invoices,
        invoice_deadline_events(t, accept_dmy, gate_nulls),
        payment_events(t, gate_nulls, written(payment_invoices(t))),
        payment_reversal_events(t, gate_nulls),
    )


def bag_union(frames: list[DataFrame]) -> DataFrame:
    """Frames of one shape (same key and event columns) by name; repeats stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def log_with_distributions(t: P2PTables, min_count: int = 2, header_diffs: DataFrame | None = None,
                           distribution_diffs: DataFrame | None = None) -> DataFrame:
    """The default flat log plus the opt-in distribution events and changes (``distr_objs`` declared)."""
    return union_events(
        flat_event_log(t, min_count=min_count, header_diffs=header_diffs),
        distribution_events(t),
        distribution_change_events(t, min_count, distribution_diffs),
        object_types=EXTENDED_TYPES,
    )


def revised_header_archive(t: P2PTables) -> DataFrame:
    """All revisions of orders that have a revision numbered 1 or more."""
    return revised_entities(t["po_header_archive"], "po_header_id")


def revised_distribution_archive(t: P2PTables) -> DataFrame:
    """All revisions of distributions that have a revision numbered 1 or more."""
    return revised_entities(t["po_distribution_archive"], "po_distribution_id")


def invoiced_order_actions(t: P2PTables) -> DataFrame:
    """Workflow actions whose ``object_id`` is an order on some invoice line."""
    return restrict_to_referenced(t["po_action_history"], "object_id", invoice_lines(t), "po_header_id")
