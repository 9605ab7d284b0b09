"""Edge cases and properties: empty archives, two vendors, row-count-preserving links, support."""

import datetime as dt

from pyspark.sql import functions as F

from ocelot.operators.changes import diff_revisions
from ocelot.operators.links import attach_objects, collect_links
from ocelot.plans import p2p
from ocelot.schemas import HEADER_IGNORED, PO_HEADER_ARCHIVE
from ocelot.sources.tables import P2PTables, load_tables


def test_empty_archive_gives_typed_empty_diffs(spark):
    empty = spark.createDataFrame([], PO_HEADER_ARCHIVE)
    diffs = diff_revisions(empty, "po_header_id", HEADER_IGNORED)
    assert diffs.count() == 0
    assert diffs.schema["changes"].dataType.simpleString() == "array<struct<field:string,old_value:string,new_value:string>>"
    t = P2PTables(spark, {"po_header_archive": empty})
    assert p2p.order_attribute_changes(t).count() == 0


def test_order_stored_twice_lists_both_vendors(spark):
    headers = spark.createDataFrame([(1, 9), (1, 10), (1, None), (2, None), (3, 3)], "po_header_id long, vendor_id long")
    got = {r.po_header_id: r.vendor_objs for r in collect_links(headers, "po_header_id", "vendor_id", "VENDOR_", "vendor_objs").collect()}
    assert got == {1: ["VENDOR_10", "VENDOR_9"], 3: ["VENDOR_3"]}


def test_attaching_links_keeps_every_event(spark, data_dir):
    t = load_tables(spark, str(data_dir / "odd"))
    rows = p2p.approval_rows(t["ap_approvals"])
    linked = attach_objects(rows, p2p.invoice_orders(t), "invoice_id", "order_objs")
    assert linked.count() == rows.count() == t["ap_approvals"].count()
    assert linked.where(F.col("order_objs").isNull()).count() == 0


def test_minimum_support_never_changes_the_history(spark, data_dir):
    t = load_tables(spark, str(data_dir / "odd"))
    history = p2p.order_attribute_changes(t)
    few = p2p.order_change_events(t, min_count=1).count()
    many = p2p.order_change_events(t, min_count=50).count()
    assert many < few
    # Changes whose label is too rare for an event are still in the history.
    from ocelot.operators.changes import change_labels

    labels = change_labels(p2p.header_revision_diffs(t).where(F.col("ts").isNotNull()))
    rare = labels.groupBy("activity").count().where("count < 2").join(labels, "activity")
    rare_changes = rare.select(
        F.concat(F.lit("ORDER_"), F.col("po_header_id").cast("string")).alias("object_id"), "ts", F.inline("changes")
    ).select("object_id", "ts", "field")
    assert rare_changes.count() > 0
    assert rare_changes.exceptAll(history.select("object_id", "ts", "field")).count() == 0


def test_tied_times_order_by_activity_then_id(spark):
    from ocelot.plans import log as L
    from ocelot.schemas import OBJECT_TYPES, flat_event_schema

    t0 = dt.datetime(2024, 1, 1)
    rows = [(a, t0, *[["ORDER_1"] if c == "order_objs" else [] for c in OBJECT_TYPES]) for a in ("B", "A", "B", "A")]
    ev = L.with_event_ids(spark.createDataFrame(rows, flat_event_schema()))
    got = [(r.activity, r.position) for r in sorted(L.ordered_positions(ev).collect(), key=lambda r: r.position)]
    assert [a for a, _ in got] == ["A", "A", "B", "B"] and [p for _, p in got] == [1, 2, 3, 4]


def test_approximate_distinct_objects_within_five_percent(spark, data_dir):
    from ocelot import jobs
    from ocelot.plans.log import all_ids, object_types_of

    base = str(data_dir / "sf0.01")
    approx = {r.activity: r.approx_objects for r in jobs.approx_distinct_objects_per_activity(spark, base).collect()}
    flat = jobs.flat_event_log(spark, base)
    exact = {
        r.activity: r.n
        for r in flat.select("activity", F.explode_outer(all_ids(object_types_of(flat))).alias("id"))
        .groupBy("activity").agg(F.countDistinct("id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for activity, n in exact.items():
        assert abs(approx[activity] - n) <= 0.05 * n, activity
