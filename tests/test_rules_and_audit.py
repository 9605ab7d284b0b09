"""Process rules and payment audits on a few rows worked out by hand. All rows are made up for the tests."""

import datetime as dt

from ocelot.plans.audit import payment_control_breaches
from ocelot.plans.rules import activity_spans, process_rules, rule_breaks
from ocelot.sources.tables import P2PTables


def day(n):
    return dt.datetime(2024, 1, n)


def test_rules_and_the_objects_that_break_them(spark):
    # nine orders are received, then paid; the tenth is paid first, at a time when nothing came before
    rows = [(activity, day(n), [f"O{k}"]) for k in range(9) for activity, n in (("receive", 1), ("pay", 2), ("pay", 3))]
    rows += [("pay", day(1), ["O9"]), ("receive", day(2), ["O9"]), ("once", day(5), ["O9"]), ("once", day(5), []), ("pay", day(1), ["O9"])]
    spans = activity_spans(spark.createDataFrame(rows, "activity string, ts timestamp_ntz, order_objs array<string>"))
    rules = process_rules(spans)
    assert {tuple(r) for r in rules.collect()} == {
        ("ORDER_OBJS", "response", "receive", "pay", 10, 9),
        ("ORDER_OBJS", "precedence", "pay", "receive", 10, 9),
    }
    assert {(r.rule, r.object_id) for r in rule_breaks(spans, rules).collect()} == {("response", "O9"), ("precedence", "O9")}
    assert process_rules(spans, least_share=0.95).count() == 0
    single = {(r.rule, r.activity, r.other_activity) for r in process_rules(spans, least_support=1).collect()}
    assert {("precedence", "once", "pay"), ("precedence", "once", "receive")} <= single
    assert rule_breaks(spans, rules.where("false")).count() == process_rules(spans.where("false")).count() == 0


def test_payments_that_passed_no_control(spark):
    invoices = [(1, [(10,), (11,)]), (2, [(12,)]), (3, []), (4, None)]
    t = P2PTables(spark, {
        "ap_payments": spark.createDataFrame(
            [(100, "PAYMENT CREATED", day(10), [1, 1, 2]), (101, "PAYMENT CREATED", day(10), [3, 4, 5, None]), (102, "PAYMENT CLEARING", day(1), [1])],
            "payment_history_id long, transaction_type string, creation_date timestamp_ntz, invoice_payment_ids array<long>"),
        # invoice 9 is paid, but not stored
        "ap_invoice_payments": spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 9)], "invoice_payment_id long, invoice_id long"),
        "ap_invoices": spark.createDataFrame(invoices, "invoice_id long, lines array<struct<po_header_id: long>>"),
        "ap_holds": spark.createDataFrame(
            [(1, day(10), None, day(10)), (2, day(1), "OK", day(10)), (3, day(1), "OK", day(11)), (3, day(1), "OK", day(11)), (4, day(11), None, day(11))],
            "invoice_id long, hold_date timestamp_ntz, release_lookup_code string, last_update_date timestamp_ntz"),
        "ap_approvals": spark.createDataFrame(
            [(1, "APPROVED", day(10)), (1, "REJECTED", day(10)), (2, "ORA", day(1)), (3, "WFAPPROVED", day(11)), (4, "MANUALLY APPROVED", day(2))],
            "invoice_id long, response string, last_update_date timestamp_ntz"),
        "rcv_transactions": spark.createDataFrame(
            [("RECEIVE", 11, day(10)), ("RECEIVE", 12, day(11)), ("DELIVER", 12, day(1))],
            "transaction_type string, po_header_id long, creation_date timestamp_ntz"),
    })
    got = sorted((r.payment_history_id, r.invoice_id, r.control) for r in payment_control_breaches(t).collect())
    assert got == [
        (100, 1, "HELD"), (100, 2, "NOT APPROVED"), (100, 2, "NOT RECEIVED"),
        (101, 3, "HELD"), (101, 3, "NOT APPROVED"), (101, 9, "NOT APPROVED"),
    ]
