"""Runnable jobs: each takes a session and the folder holding the source tables.

Every function here reads the staged source tables under ``base`` (as
``<base>/<table>.parquet``) and returns a DataFrame. Jobs that write (the
log build, the sinks, staging and streaming) write into a fresh folder under
the session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back. The log builds and the snapshot keep one folder for each
source folder, where the newest complete run counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.plans import log as L
from ocelot.plans import p2p
from ocelot.session import written
from ocelot.sources.tables import load_tables


def _t(spark: SparkSession, base: str):
    return load_tables(spark, base)


def _flat(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return p2p.flat_event_log(t, header_diffs=written(p2p.header_revision_diffs(t)))


def _events(spark: SparkSession, base: str) -> DataFrame:
    return L.with_event_ids(written(_flat(spark, base)))


# ------------------------------------------------------------ extractors


def order_action_events(spark: SparkSession, base: str) -> DataFrame:
    """Workflow-action events of invoiced orders with the order's vendors."""
    return p2p.order_action_events(_t(spark, base))


def order_action_events_po_only(spark: SparkSession, base: str) -> DataFrame:
    """Order action events without requisition actions whose id collides with an order."""
    return p2p.order_action_events(_t(spark, base), po_only=True)


def order_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Order header change events for field combinations seen at least twice."""
    t = _t(spark, base)
    return p2p.order_change_events(t, diffs=written(p2p.header_revision_diffs(t)))


def goods_receipt_events(spark: SparkSession, base: str) -> DataFrame:
    """Goods-receipt events from receiving rows of type RECEIVE."""
    return p2p.goods_receipt_events(_t(spark, base))


def requisition_events(spark: SparkSession, base: str) -> DataFrame:
    """Requisition-creation events, one per requisition-to-order path."""
    return p2p.requisition_events(_t(spark, base))


def requisition_events_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Requisition events with identical events collapsed."""
    return p2p.requisition_events_distinct(_t(spark, base))


def requisition_events_via_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Requisition events resolved through each line's latest receipt."""
    return p2p.requisition_events_via_receipts(_t(spark, base))


def invoice_created_events(spark: SparkSession, base: str) -> DataFrame:
    """Invoice-creation events with the invoice's vendor and orders."""
    return p2p.invoice_created_events(_t(spark, base))


def invoice_hold_events(spark: SparkSession, base: str) -> DataFrame:
    """Invoice hold events with the invoice's orders."""
    return p2p.invoice_hold_events(_t(spark, base))


def invoice_release_events(spark: SparkSession, base: str) -> DataFrame:
    """Invoice hold-release events with the invoice's orders."""
    return p2p.invoice_release_events(_t(spark, base))


def invoice_approval_events(spark: SparkSession, base: str) -> DataFrame:
    """Invoice approval-response events with the invoice's orders."""
    return p2p.invoice_approval_events(_t(spark, base))


def invoice_deadline_events(spark: SparkSession, base: str) -> DataFrame:
    """Due-date and discount-date events from ISO schedule dates."""
    return p2p.invoice_deadline_events(_t(spark, base))


def invoice_deadline_events_dmy(spark: SparkSession, base: str) -> DataFrame:
    """Deadline events that also accept DD-MON-YY schedule dates."""
    return p2p.invoice_deadline_events(_t(spark, base), accept_dmy=True)


def invoice_deadlines_met(spark: SparkSession, base: str) -> DataFrame:
    """Whether the first payment of an invoice came before each of its due and discount dates."""
    return p2p.invoice_deadlines_met(_t(spark, base))


def payment_control_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Invoices that were paid while on hold, before any goods receipt or before approval."""
    from ocelot.plans.audit import payment_control_breaches as breaches

    return breaches(_t(spark, base))


def payment_events(spark: SparkSession, base: str) -> DataFrame:
    """Payment events with their invoice payments and invoices."""
    return p2p.payment_events(_t(spark, base))


def payment_reversal_events(spark: SparkSession, base: str) -> DataFrame:
    """Invoice-payment reversal events."""
    return p2p.payment_reversal_events(_t(spark, base))


def distribution_events(spark: SparkSession, base: str) -> DataFrame:
    """Opt-in order distribution events."""
    return p2p.distribution_events(_t(spark, base))


def distribution_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Opt-in distribution change events."""
    t = _t(spark, base)
    return p2p.distribution_change_events(t, diffs=written(p2p.distribution_revision_diffs(t)))


def flat_event_log(spark: SparkSession, base: str) -> DataFrame:
    """The default flat event log."""
    return _flat(spark, base)


def log_with_distributions(spark: SparkSession, base: str) -> DataFrame:
    """The flat log with the opt-in distribution events added."""
    t = _t(spark, base)
    return p2p.log_with_distributions(t, header_diffs=written(p2p.header_revision_diffs(t)),
                                      distribution_diffs=written(p2p.distribution_revision_diffs(t)))


# ------------------------------------------------------------ links and lookups


def invoiced_orders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders named by invoice lines."""
    return p2p.invoiced_orders(_t(spark, base))


def invoice_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders per invoice."""
    return p2p.invoice_orders(_t(spark, base))


def order_vendors(spark: SparkSession, base: str) -> DataFrame:
    """Vendors per order."""
    return p2p.order_vendors(_t(spark, base))


def invoice_payment_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoices per invoice payment."""
    return p2p.invoice_payment_invoices(_t(spark, base))


def payment_invoice_payments(spark: SparkSession, base: str) -> DataFrame:
    """Invoice payments per payment history entry."""
    return p2p.payment_invoice_payments(_t(spark, base))


def payment_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoices per payment history entry, through its invoice payments."""
    return p2p.payment_invoices(_t(spark, base))


def payment_dists_with_invoice_payment(spark: SparkSession, base: str) -> DataFrame:
    """Payment distributions naming an invoice payment."""
    return p2p.payment_dists(_t(spark, base))


def distribution_first_order(spark: SparkSession, base: str) -> DataFrame:
    """Order of each distribution's earliest stored row."""
    return p2p.distribution_first_order(_t(spark, base))


def requisition_line_last_order(spark: SparkSession, base: str) -> DataFrame:
    """Order of each requisition line's latest receipt."""
    return p2p.requisition_line_last_order(_t(spark, base))


def requisition_order_paths(spark: SparkSession, base: str) -> DataFrame:
    """Requisition-to-order paths."""
    return p2p.requisition_order_paths(_t(spark, base))


def invoiced_order_actions(spark: SparkSession, base: str) -> DataFrame:
    """Workflow actions of invoiced orders."""
    return p2p.invoiced_order_actions(_t(spark, base))


def revised_header_archive(spark: SparkSession, base: str) -> DataFrame:
    """Header archive rows of revised orders."""
    return p2p.revised_header_archive(_t(spark, base))


def revised_distribution_archive(spark: SparkSession, base: str) -> DataFrame:
    """Distribution archive rows of revised distributions."""
    return p2p.revised_distribution_archive(_t(spark, base))


# ------------------------------------------------------------ change history


def header_revision_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Field differences between consecutive order header revisions."""
    return p2p.header_revision_diffs(_t(spark, base))


def distribution_revision_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Field differences between consecutive distribution revisions."""
    return p2p.distribution_revision_diffs(_t(spark, base))


def order_attribute_changes(spark: SparkSession, base: str) -> DataFrame:
    """Order object-change history."""
    return p2p.order_attribute_changes(_t(spark, base))


def distribution_attribute_changes(spark: SparkSession, base: str) -> DataFrame:
    """Distribution object-change history."""
    return p2p.distribution_attribute_changes(_t(spark, base))


def order_state_at(spark: SparkSession, base: str, at: str = "2023-01-01 00:00:00") -> DataFrame:
    """Each order's compared header fields as of the time ``at``; orders whose replay misses their last revision are written apart."""
    from ocelot.sinks.runs import commit_run, new_run, write_table

    t = _t(spark, base)
    diffs = written(p2p.header_revision_diffs(t))
    run = new_run(_lasting_dest(spark, "order-states", base))
    write_table(p2p.failed_replays(t, diffs), run, "failed_replays")
    states = spark.read.parquet(write_table(p2p.order_state_at(t, at, diffs), run, "order_states"))
    commit_run(spark, run, ["failed_replays", "order_states"])
    return states


def change_label_support(spark: SparkSession, base: str) -> DataFrame:
    """Support of each order change label."""
    return p2p.change_label_support(_t(spark, base))


def change_field_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each header field changes and on how many orders."""
    changes = p2p.order_attribute_changes(_t(spark, base))
    return changes.groupBy("field").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("object_id").alias("orders")
    )


def ignored_only_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Header revisions that change only bookkeeping columns."""
    from ocelot.operators.changes import ignored_only_revisions as ignored
    from ocelot.schemas import HEADER_IGNORED

    return ignored(_t(spark, base)["po_header_archive"], "po_header_id", HEADER_IGNORED)


# ------------------------------------------------------------ reports over the flat log


def activity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per activity after the null gate."""
    from ocelot.operators.events import activity_counts as counts

    return counts(_flat(spark, base))


def activity_counts_before_gate(spark: SparkSession, base: str) -> DataFrame:
    """Events per activity before rows with null activity or time are dropped."""
    from ocelot.operators.events import activity_counts as counts

    t = _t(spark, base)
    return counts(p2p.flat_event_log(t, gate_nulls=False, header_diffs=written(p2p.header_revision_diffs(t))))


def activity_object_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct objects per activity and object type."""
    return L.activity_object_type_counts(written(_flat(spark, base)))


def approx_distinct_objects_per_activity(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct objects per activity."""
    return L.approx_distinct_objects_per_activity(_flat(spark, base))


def schedule_date_quality(spark: SparkSession, base: str) -> DataFrame:
    """Present, parsed and unparseable values per schedule date field."""
    return p2p.schedule_date_quality(_t(spark, base))


def invoices_with_many_orders(spark: SparkSession, base: str) -> DataFrame:
    """Invoices naming more than one distinct order."""
    return (
        p2p.invoice_orders(_t(spark, base))
        .select("invoice_id", F.size("order_objs").cast("bigint").alias("orders"))
        .where(F.col("orders") > 1)
    )


def requisition_lines_multi_order(spark: SparkSession, base: str) -> DataFrame:
    """Requisition lines received against more than one order."""
    return (
        p2p.receipts(_t(spark, base))
        .groupBy("requisition_line_id")
        .agg(F.countDistinct("po_header_id").alias("orders"))
        .where(F.col("orders") > 1)
    )


def dangling_payment_links(spark: SparkSession, base: str) -> DataFrame:
    """Payments whose distributions resolve to no invoice payment, with the reason."""
    t = _t(spark, base)
    resolved = p2p.payment_dists(t).join(
        t["ap_invoice_payments"].select("invoice_payment_id"), "invoice_payment_id", "left_semi"
    ).select("payment_history_id")
    named = F.exists("invoice_payment_ids", lambda x: x.isNotNull())
    reason = F.when(named, "all dangling").otherwise("no distribution").alias("reason")
    return t["ap_payments"].select("payment_history_id", reason).join(resolved, "payment_history_id", "left_anti")


# ------------------------------------------------------------ the log


def log_events(spark: SparkSession, base: str) -> DataFrame:
    """Flat events of the default log with content-derived ids."""
    return L.log_events(_events(spark, base))


def log_objects(spark: SparkSession, base: str) -> DataFrame:
    """Distinct objects of the default log."""
    return L.log_objects(_flat(spark, base))


def log_relations(spark: SparkSession, base: str) -> DataFrame:
    """Event-to-object relations of the default log."""
    return L.log_relations(_events(spark, base))


def qualify_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Lifecycle-qualified relations of the default log."""
    return L.qualify_lifecycle(written(_events(spark, base)))


def object_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Object-to-object edges of objects sharing an event."""
    return L.object_interactions(written(_flat(spark, base)))


def object_lifecycle_spans(spark: SparkSession, base: str) -> DataFrame:
    """Events, first and last time per object."""
    return L.object_lifecycle_spans(_flat(spark, base))


def orphan_object_changes(spark: SparkSession, base: str) -> DataFrame:
    """Order changes whose order has no event in the default log."""
    t = _t(spark, base)
    diffs = written(p2p.header_revision_diffs(t))
    objects = L.log_objects(p2p.flat_event_log(t, header_diffs=diffs)).select("object_id")
    return p2p.order_attribute_changes(t, diffs).join(objects, "object_id", "left_anti")


def ordered_event_log(spark: SparkSession, base: str) -> DataFrame:
    """Events of the default log with their position in export order."""
    from ocelot.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return L.ordered_positions(_events(spark, base))


def build_invoice_slice(spark: SparkSession, base: str) -> DataFrame:
    """Invoice-creation events with ids and their relations."""
    events = L.with_event_ids(written(p2p.invoice_created_events(_t(spark, base))))
    return events.select("event_id", "activity", "ts", F.inline(L.typed_refs(L.object_types_of(events))))


def flat_log_packed(spark: SparkSession, base: str) -> DataFrame:
    """The flat log with each id list packed as ' AND ' text, as for CSV."""
    from ocelot.sinks.ocel import flat_packed

    return flat_packed(_flat(spark, base))


# ------------------------------------------------------------ jobs that write


def _dest(spark: SparkSession, label: str) -> str:
    from ocelot.session import scratch_dir

    return scratch_dir(spark, label)


def _lasting_dest(spark: SparkSession, label: str, base: str) -> str:
    # The same for every call on one source folder, so that a new run replaces the one before.
    from ocelot.session import shared_dir

    return f"{shared_dir(spark)}/ocelot/{label}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def build_p2p_log(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the default log; returns its event table read back."""
    from ocelot.plans.build import build_p2p_log as build

    run = build(_t(spark, base), _lasting_dest(spark, "log", base))
    return spark.read.parquet(f"{run}/events")


def build_p2p_log_extended(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the log with lifecycle qualifiers and interaction edges; returns the relations."""
    from ocelot.plans.build import BuildOptions
    from ocelot.plans.build import build_p2p_log as build

    run = build(_t(spark, base), _lasting_dest(spark, "log-extended", base),
                BuildOptions(qualify_lifecycle=True, object_interactions=True))
    return spark.read.parquet(f"{run}/relations")


def build_log_from_csv(spark: SparkSession, base: str) -> DataFrame:
    """Stage the source tables as CSV files and build the default log from those files alone; returns its events."""
    from ocelot.plans.build import DEFAULT_INPUTS
    from ocelot.plans.build import build_p2p_log as build
    from ocelot.sources.staging import load_csv, stage_csv

    staged = stage_csv(_t(spark, base), _lasting_dest(spark, "csv", base), DEFAULT_INPUTS)
    run = build(load_csv(spark, staged, DEFAULT_INPUTS), _lasting_dest(spark, "log-from-csv", base))
    return spark.read.parquet(f"{run}/events")


def build_group_log(spark: SparkSession, base: str) -> DataFrame:
    """One log over two units, of which the second's documents are staged from shared parent and child tables; returns its events."""
    from ocelot.plans.build import build_p2p_log as build
    from ocelot.sources.ledger import stage_ledger, with_ledger

    t = _t(spark, base)
    staged = stage_ledger(t, _lasting_dest(spark, "ledger", base))
    run = build(with_ledger(t, staged), _lasting_dest(spark, "group-log", base))
    return spark.read.parquet(f"{run}/events")


def run_extract_build_export(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot, enriched log and relational export in a row; returns the exported event-to-object table."""
    from ocelot.plans.build import extract_build_export

    run = extract_build_export(_t(spark, base), _lasting_dest(spark, "workflow", base))
    return spark.read.parquet(f"{run}/event_object")


def refresh_log(spark: SparkSession, base: str, at: str = "2024-07-01 00:00:00") -> DataFrame:
    """Build the log of the rows last updated before ``at``, add all others; returns the events that this added or removed."""
    from ocelot.plans.build import build_p2p_log as build
    from ocelot.plans.refresh import refresh_log as refresh
    from ocelot.plans.refresh import split_extracts

    earlier, later = split_extracts(_t(spark, base), at)
    dest = _dest(spark, "refreshed-log")
    build(earlier, dest)
    run = refresh(earlier, later, dest, f"from {at}")
    return spark.read.parquet(f"{run}/event_changes").select("event_id", "activity", "ts", "change")


def _built_log(spark: SparkSession, base: str):
    from ocelot.plans.build import build_p2p_log as build
    from ocelot.plans.build import read_log

    dest = _dest(spark, "log")
    build(_t(spark, base), dest)
    return read_log(spark, dest)


def export_ocel_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write the OCEL 2.0 relational tables of the default log; returns the object table."""
    from ocelot.sinks.ocel import write_ocel2_tables
    from ocelot.sinks.runs import commit_run, new_run

    ocel = _built_log(spark, base)
    run = new_run(_dest(spark, "ocel2-tables"))
    commit_run(spark, run, write_ocel2_tables(ocel, run), count_rows=False)
    return spark.read.parquet(f"{run}/object")


def export_ocel_records(spark: SparkSession, base: str, fmt: str = "json") -> DataFrame:
    """Write OCEL 2.0 event and object records of the default log; returns the event records."""
    from ocelot.sinks.ocel import EVENT_RECORD_SCHEMA, read_records, write_ocel2_records

    ocel = _built_log(spark, base)
    out = _dest(spark, "ocel2-records")
    write_ocel2_records(ocel, out, fmt)
    return read_records(spark, f"{out}/events", fmt, EVENT_RECORD_SCHEMA, "event")


def export_ocel1_view(spark: SparkSession, base: str, fmt: str = "json") -> DataFrame:
    """Write the OCEL 1.0 view of the default log; returns the event records with omap."""
    from ocelot.sinks.ocel import OCEL1_EVENT_SCHEMA, read_records, write_ocel1

    ocel = _built_log(spark, base)
    out = _dest(spark, "ocel1")
    write_ocel1(ocel, out, fmt)
    return read_records(spark, f"{out}/events", fmt, OCEL1_EVENT_SCHEMA, "event")


def extract_p2p_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Stage the twelve source tables as a Parquet snapshot; returns rows per staged table."""
    from ocelot.sources.staging import extract_snapshot, snapshot_counts

    run = extract_snapshot(_t(spark, base), _lasting_dest(spark, "snapshot", base))
    return snapshot_counts(spark, run)


def extract_from_relational(spark: SparkSession, base: str) -> DataFrame:
    """Stage invoices, requisitions and payments from their shared parent and child tables; returns them with their lists."""
    from ocelot.sources.ledger import documents_of, stage_ledger

    return documents_of(spark, stage_ledger(_t(spark, base), _lasting_dest(spark, "ledger", base)))


def stage_and_reload_csv(spark: SparkSession, base: str) -> DataFrame:
    """Stage the flat tables as CSV and read them back; returns the round-trip counts."""
    from ocelot.sources.staging import stage_and_reload

    return stage_and_reload(_t(spark, base), _dest(spark, "csv"))


def validate_source_tables(spark: SparkSession, base: str) -> DataFrame:
    """Key health of every source table; null-key rows are quarantined."""
    from ocelot.sinks.runs import new_run
    from ocelot.sources.validate import validate_tables

    return validate_tables(_t(spark, base), new_run(_dest(spark, "quarantine")))


def discover_archive_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column lists of both revision archives as stored."""
    from ocelot.sources.staging import discover_columns

    t = _t(spark, base)
    return discover_columns(t["po_header_archive"], "po_header_archive").unionByName(
        discover_columns(t["po_distribution_archive"], "po_distribution_archive")
    )


# ------------------------------------------------------------ streams


def stream_goods_receipt_events(spark: SparkSession, base: str) -> DataFrame:
    """Goods-receipt events from receiving rows read as a stream; returns the event table."""
    from ocelot.streaming import events as S

    out = _dest(spark, "stream-receipts")
    src = S.stream_table(spark, base, "rcv_transactions")
    S.start_file_sink(S.goods_receipt_stream(src), f"{out}/events", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/events")


def stream_invoice_approval_events(spark: SparkSession, base: str) -> DataFrame:
    """Approval events from approval rows read as a stream; returns the event table."""
    from ocelot.streaming import events as S

    out = _dest(spark, "stream-approvals")
    t = _t(spark, base)
    links = S.invoice_links(t)
    src = S.stream_table(spark, base, "ap_approvals")
    S.start_file_sink(S.approval_stream(src, t, links), f"{out}/events", f"{out}/checkpoint").awaitTermination()
    links.unpersist()
    return spark.read.parquet(f"{out}/events")


def stream_payment_events(spark: SparkSession, base: str) -> DataFrame:
    """Payment events from payment history rows read as a stream; returns the event table."""
    from ocelot.streaming import events as S

    out = _dest(spark, "stream-payments")
    t = _t(spark, base)
    invoice_payments = t["ap_invoice_payments"].persist()
    src = S.stream_table(spark, base, "ap_payments")
    S.start_payment_stream(src, t, f"{out}/events", f"{out}/checkpoint",
                           invoice_payments=invoice_payments).awaitTermination()
    invoice_payments.unpersist()
    return S.read_payment_sink(spark, f"{out}/events")


def stream_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Order changes from archived revisions read as a stream; returns the changes of each revision."""
    from ocelot.streaming import events as S
    from ocelot.streaming.order_changes import read_order_changes, start_order_change_stream

    out = _dest(spark, "stream-order-changes")
    src = S.stream_table(spark, base, "po_header_archive")
    start_order_change_stream(src, _t(spark, base)["po_headers"], f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return read_order_changes(spark, f"{out}/changes")


def object_directly_follows(spark: SparkSession, base: str) -> DataFrame:
    """Object-centric directly-follows counts of the default log."""
    from ocelot.plans.discovery import object_directly_follows as dfg

    return dfg(written(_events(spark, base)))


def order_process_variants(spark: SparkSession, base: str) -> DataFrame:
    """The distinct activity sequences of orders in the default log, and the orders that follow each."""
    from ocelot.plans.discovery import order_process_variants as variants

    return variants(_flat(spark, base))


def order_process_executions(spark: SparkSession, base: str) -> DataFrame:
    """Per order of the default log, the requisitions, invoices and payments that belong to it."""
    from ocelot.plans.discovery import order_process_executions as executions

    return executions(_flat(spark, base))


def order_origins(spark: SparkSession, base: str) -> DataFrame:
    """The headers that each order originates from; the order lines that name one are staged first."""
    from ocelot.sinks.runs import commit_run, new_run, write_table

    run = new_run(_lasting_dest(spark, "originating-lines", base))
    lines = spark.read.parquet(write_table(p2p.originating_lines(_t(spark, base)), run, "originating_lines"))
    commit_run(spark, run, ["originating_lines"])
    return p2p.order_origins(lines)


def order_cycle_times(spark: SparkSession, base: str) -> DataFrame:
    """Per order: first requisition, receipt, invoice and payment times of the default log."""
    from ocelot.plans.discovery import order_cycle_times as cycle

    return cycle(written(_events(spark, base)))


def discover_process_rules(spark: SparkSession, base: str, least_support: int = 2, least_share: float = 0.9) -> DataFrame:
    """Which activities follow or precede others in an object's life; the objects that break a rule are written beside the rules."""
    from ocelot.plans.rules import activity_spans, process_rules, rule_breaks
    from ocelot.sinks.runs import commit_run, new_run, write_table

    spans = written(activity_spans(_flat(spark, base)))
    run = new_run(_lasting_dest(spark, "process-rules", base))
    rules = spark.read.parquet(write_table(process_rules(spans, least_support, least_share), run, "rules"))
    write_table(rule_breaks(spans, rules), run, "rule_breaks")
    commit_run(spark, run, ["rules", "rule_breaks"])
    return rules


def predict_late_payments(spark: SparkSession, base: str, at: str = "2024-01-01 00:00:00") -> DataFrame:
    """How likely each invoice created from ``at`` on is to miss its due dates; the log loss is written beside the predictions."""
    from ocelot.plans.late_payments import due_dates, log_losses, predict_late
    from ocelot.sinks.runs import commit_run, new_run, write_table

    run = new_run(_lasting_dest(spark, "late-payments", base))
    predicted = spark.read.parquet(write_table(predict_late(written(due_dates(_t(spark, base))), at), run, "predictions"))
    write_table(log_losses(predicted), run, "log_loss")
    commit_run(spark, run, ["predictions", "log_loss"])
    return predicted.drop("share_by_days")
