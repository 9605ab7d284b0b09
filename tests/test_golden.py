"""A hand-worked procure-to-pay case: every extractor, link rule and edge case in 18 events.

The input is given as relational ERP tables (child tables separate) and is
nested into the staged shape by the relational extraction before the log is
built. Dates are in January 2024, at midnight unless a time is given.
"""

import datetime as dt

from pyspark.sql import types as T

from ocelot.plans import log as L
from ocelot.plans import p2p
from ocelot.schemas import OBJECT_TYPES, SOURCE_SCHEMAS
from ocelot.sources.erp import relational_tables


def day(d, h=0, m=0):
    return dt.datetime(2024, 1, d, h, m)


def frame(spark, schema: T.StructType, rows: list[dict]):
    """A frame of ``schema`` with the given columns set and every other column null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def flat_schema(table, drop=()):
    return T.StructType([f for f in SOURCE_SCHEMAS[table].fields if f.name not in drop])


def child_schema(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


LONG, STR, TS = T.LongType(), T.StringType(), T.TimestampNTZType()


def golden_tables(spark):
    rel = {
        "po_headers": frame(spark, flat_schema("po_headers"), [
            {"po_header_id": 1, "vendor_id": 9}, {"po_header_id": 2}, {"po_header_id": 3, "vendor_id": 10}]),
        "po_action_history": frame(spark, flat_schema("po_action_history"), [
            {"object_id": 1, "object_type_code": "PO", "action_code": "SUBMIT", "creation_date": day(2)},
            {"object_id": 1, "object_type_code": "PO", "creation_date": day(3)},
            {"object_id": 2, "object_type_code": "REQUISITION", "action_code": "APPROVE", "creation_date": day(3)},
            {"object_id": 3, "object_type_code": "PO", "action_code": "SUBMIT", "creation_date": day(2)}]),
        "po_header_archive": frame(spark, flat_schema("po_header_archive"), [
            {"po_header_id": k, "revision_num": r, "last_update_date": day(d), "last_updated_by": by, "comments": c, "terms_id": term}
            for k, r, d, by, c, term in [
                (1, 0, 2, 7, None, 10), (1, 1, 4, 7, None, 20), (1, 2, 5, 8, None, 20), (1, 3, 6, 8, "rush", 30),
                (3, 0, 2, 7, None, 10), (3, 1, 7, 7, None, 40), (4, 0, 2, 7, "draft", 10), (4, 1, 8, 7, None, 10)]]),
        "po_distributions": frame(spark, flat_schema("po_distributions"), [
            {"po_distribution_id": 701, "po_header_id": 1, "req_distribution_id": 601},
            {"po_distribution_id": 702, "po_header_id": 1, "req_distribution_id": 602},
            {"po_distribution_id": 703, "po_header_id": 2}]),
        "po_distribution_archive": frame(spark, flat_schema("po_distribution_archive"), []),
        "rcv_transactions": frame(spark, flat_schema("rcv_transactions"), [
            {"creation_date": day(9), "transaction_type": "RECEIVE", "po_header_id": 1},
            {"creation_date": day(9), "transaction_type": "DELIVER", "po_header_id": 1},
            {"creation_date": day(9), "transaction_type": "RECEIVE"}]),
        "ap_holds": frame(spark, flat_schema("ap_holds"), [
            {"invoice_id": 100, "hold_date": day(12), "last_update_date": day(13), "release_lookup_code": "APPROVED"},
            {"invoice_id": 101, "hold_date": day(14), "last_update_date": day(14)}]),
        "ap_approvals": frame(spark, flat_schema("ap_approvals"), [
            {"invoice_id": 100, "last_update_date": day(15), "response": "APPROVED"},
            {"invoice_id": 101, "last_update_date": day(15)}]),
        "ap_invoice_payments": frame(spark, flat_schema("ap_invoice_payments"), [
            {"invoice_id": 100, "invoice_payment_id": 800, "last_update_date": day(16)},
            {"invoice_id": 100, "invoice_payment_id": 801, "last_update_date": day(18), "reversal_inv_pmt_id": 800}]),
        "ap_invoices": frame(spark, flat_schema("ap_invoices", ("lines", "schedules")), [
            {"invoice_id": 100, "creation_date": day(10), "vendor_id": 9},
            {"invoice_id": 101, "creation_date": day(11)}]),
        "ap_invoice_lines": frame(spark, child_schema([("invoice_id", LONG), ("line_number", LONG), ("po_header_id", LONG)]), [
            {"invoice_id": 100, "line_number": 1, "po_header_id": 1}, {"invoice_id": 100, "line_number": 2, "po_header_id": 1},
            {"invoice_id": 100, "line_number": 3, "po_header_id": 2}, {"invoice_id": 101, "line_number": 1}]),
        "ap_payment_schedules": frame(spark, child_schema([("invoice_id", LONG), ("payment_num", LONG), ("due_date", STR), ("discount_date", STR)]), [
            {"invoice_id": 100, "payment_num": 1, "due_date": "2024-01-31", "discount_date": "2024-01-20 10:00:00"},
            {"invoice_id": 101, "payment_num": 1, "due_date": "not-a-date"}]),
        "requisition_headers": frame(spark, flat_schema("requisitions", ("lines",)), [
            {"requisition_header_id": 50, "creation_date": day(1)}, {"requisition_header_id": 51, "creation_date": day(1)}]),
        "requisition_lines": frame(spark, child_schema([("requisition_header_id", LONG), ("requisition_line_id", LONG), ("line_num", LONG)]), [
            {"requisition_header_id": 50, "requisition_line_id": 501, "line_num": 1},
            {"requisition_header_id": 50, "requisition_line_id": 502, "line_num": 2},
            {"requisition_header_id": 51, "requisition_line_id": 511, "line_num": 1}]),
        "req_distributions": frame(spark, child_schema([("requisition_line_id", LONG), ("distribution_id", LONG), ("distribution_num", LONG)]), [
            {"requisition_line_id": 501, "distribution_id": 601, "distribution_num": 1},
            {"requisition_line_id": 502, "distribution_id": 602, "distribution_num": 1}]),
        "ap_payment_history": frame(spark, flat_schema("ap_payments", ("invoice_payment_ids",)), [
            {"payment_history_id": 900, "transaction_type": "PAYMENT CREATED", "creation_date": day(16)},
            {"payment_history_id": 901, "transaction_type": "PAYMENT CLEARING", "creation_date": day(17)}]),
        "ap_payment_hist_dists": frame(spark, child_schema([("payment_history_id", LONG), ("invoice_payment_id", LONG), ("dist_num", LONG)]), [
            {"payment_history_id": 900, "invoice_payment_id": 800, "dist_num": 1},
            {"payment_history_id": 900, "invoice_payment_id": 800, "dist_num": 2},
            {"payment_history_id": 901, "invoice_payment_id": 899, "dist_num": 1}]),
    }
    return relational_tables(spark, rel)


EXPECTED_EVENTS = [
    (day(1), "CREATE PURCHASE REQUISITION", ("ORDER_1", "REQ_50")),
    (day(1), "CREATE PURCHASE REQUISITION", ("ORDER_1", "REQ_50")),
    (day(2), "PO SUBMIT", ("ORDER_1", "VENDOR_9")),
    (day(3), "REQUISITION APPROVE", ("ORDER_2",)),
    (day(4), "Changed TERMS_ID", ("ORDER_1", "VENDOR_9")),
    (day(7), "Changed TERMS_ID", ("ORDER_3", "VENDOR_10")),
    (day(9), "GOODS RECEIPT", ("ORDER_1",)),
    (day(10), "INVOICE CREATED", ("INVOICE_100", "ORDER_1", "ORDER_2", "VENDOR_9")),
    (day(11), "INVOICE CREATED", ("INVOICE_101",)),
    (day(12), "INVOICE HELD", ("INVOICE_100", "ORDER_1", "ORDER_2")),
    (day(13), "INVOICE RELEASED", ("INVOICE_100", "ORDER_1", "ORDER_2")),
    (day(14), "INVOICE HELD", ("INVOICE_101",)),
    (day(15), "INVOICE APPROVED", ("INVOICE_100", "ORDER_1", "ORDER_2")),
    (day(16), "PAYMENT CREATED", ("INVOICE_100", "INVPAY_800", "PAYMENT_900")),
    (day(17), "PAYMENT CLEARING", ("INVPAY_899", "PAYMENT_901")),
    (day(18), "INVOICE REVERSED", ("INVPAY_800", "INVPAY_801")),
    (day(21, 9, 59), "INVOICE DISCOUNT_DATE", ("INVOICE_100",)),
    (day(31, 23, 59), "INVOICE DUE_DATE", ("INVOICE_100",)),
]

EXPECTED_CHANGES = [
    ("ORDER_1", day(4), "TERMS_ID", "10", "20"),
    ("ORDER_1", day(6), "COMMENTS", None, "rush"),
    ("ORDER_1", day(6), "TERMS_ID", "20", "30"),
    ("ORDER_3", day(7), "TERMS_ID", "10", "40"),
    ("ORDER_4", day(8), "COMMENTS", "draft", None),
]


def test_golden_events_objects_relations_and_changes(spark):
    t = golden_tables(spark)
    events = L.with_event_ids(p2p.flat_event_log(t)).cache()
    got = sorted((r.ts, r.activity, tuple(sorted(sum((r[c] for c in OBJECT_TYPES), [])))) for r in events.collect())
    assert got == sorted(EXPECTED_EVENTS)
    assert L.log_objects(events).count() == 13
    assert L.log_relations(events).count() == 36
    changes = sorted(
        (r.object_id, r.ts, r.field, r.old_value, r.new_value) for r in p2p.order_attribute_changes(t).collect()
    )
    assert changes == sorted(EXPECTED_CHANGES, key=lambda c: (c[0], c[1], c[2]))
