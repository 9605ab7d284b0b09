"""Links, opt-in events, process variants and replayed states on a few rows worked out by hand. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from ocelot import jobs
from ocelot.operators.links import first_link, last_link
from ocelot.plans import p2p
from ocelot.plans.discovery import order_process_variants
from ocelot.schemas import HEADER_IGNORED
from ocelot.sinks.runs import latest_run
from ocelot.sources.staging import reload_counts, stage_table
from ocelot.sources.tables import P2PTables, load_tables
from tests.compare import spark_bag
from tests.test_staging import tricky_holds


def day(n):
    return dt.datetime(2024, 1, n)


def test_first_and_last_link(spark):
    rows = [(1, 10, day(2)), (1, 11, day(1)), (1, 9, None), (2, 20, None), (2, None, day(1)), (3, 31, day(4)), (3, 30, day(4)), (None, 5, day(1))]
    links = spark.createDataFrame(rows, "k long, target long, at timestamp_ntz")
    assert {tuple(r) for r in first_link(links, "k", "target", "at").collect()} == {(1, 11), (2, 20), (3, 30)}
    assert {tuple(r) for r in last_link(links, "k", "target", "at").collect()} == {(1, 10), (3, 31)}


def test_distribution_events_and_changes(spark):
    t = P2PTables(spark, {
        "po_distributions": spark.createDataFrame(
            [(1, 100, day(1), day(5)), (2, 200, day(1), None)], "po_distribution_id long, po_header_id long, creation_date timestamp_ntz, last_update_date timestamp_ntz"),
        "po_distribution_archive": spark.createDataFrame(
            [(1, 0, day(1), 5, "a"), (1, 1, day(2), 6, "a"), (2, 0, day(1), 7, "a"), (2, 1, day(3), 8, "a"), (2, 2, day(4), 8, "b")],
            "po_distribution_id long, revision_num long, last_update_date timestamp_ntz, quantity long, note string"),
    })
    events = [(r.activity, r.ts, r.distr_objs, r.order_objs) for r in p2p.distribution_events(t).collect()]
    assert events == [("ORDER DISTRIBUTION", day(5), ["DISTR_1"], ["ORDER_100"])]
    # the change of the note occurs once, which is too rare
    changes = sorted((r.activity, r.ts, r.distr_objs, r.order_objs) for r in p2p.distribution_change_events(t).collect())
    assert changes == [("Changed QUANTITY", day(2), ["DISTR_1"], ["ORDER_100"]), ("Changed QUANTITY", day(3), ["DISTR_2"], ["ORDER_200"])]


def test_requisition_events_follow_the_last_receipt(spark):
    t = P2PTables(spark, {
        "requisitions": spark.createDataFrame([(7, day(1), [(71,), (72,)])], "requisition_header_id long, creation_date timestamp_ntz, lines array<struct<requisition_line_id: long>>"),
        "rcv_transactions": spark.createDataFrame(
            [("RECEIVE", 100, 71, day(2)), ("RECEIVE", 101, 71, day(3)), ("DELIVER", 102, 71, day(4))],
            "transaction_type string, po_header_id long, requisition_line_id long, creation_date timestamp_ntz"),
    })
    got = [(r.ts, r.req_objs, r.order_objs) for r in p2p.requisition_events_via_receipts(t).collect()]
    assert got == [(day(1), ["REQ_7"], ["ORDER_101"])]


def test_process_variants(spark):
    rows = [("b", day(1), ["O1", "O2"]), ("a", day(1), ["O1", "O2"]), ("c", day(2), ["O1"]), ("c", day(3), ["O2"]), ("a", day(1), ["O3"]), ("a", day(1), ["O3"]), ("z", day(1), [])]
    flat = spark.createDataFrame(rows, "activity string, ts timestamp_ntz, order_objs array<string>")
    # in one slice, and in a slice for each microsecond
    for width in (1 << 50, 1):
        assert {(tuple(r.activities), r.orders) for r in order_process_variants(flat, width).collect()} == {(("a", "b", "c"), 2), (("a", "a"), 1)}


def test_the_state_after_all_changes_is_the_last_revision(spark, data_dir):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    got = p2p.order_state_at(t, "9999-01-01 00:00:00")
    fields = [c for c in got.columns if c not in ("po_header_id", "revision_num")]
    assert not set(fields) & set(HEADER_IGNORED)
    last = t["po_header_archive"].groupBy("po_header_id").agg(F.max_by(F.struct("revision_num", *fields), "revision_num").alias("s"))
    assert spark_bag(got) == spark_bag(last.select("po_header_id", "s.*"))


def test_a_lost_staged_row_is_seen(spark, scratch):
    src = tricky_holds(spark)
    assert stage_table(src, f"{scratch}/whole") == reload_counts(src, f"{scratch}/whole")[0] == 3
    stage_table(src.where("hold_id < 3"), f"{scratch}/short")
    assert reload_counts(src, f"{scratch}/short") == (2, 0)


def test_a_new_snapshot_replaces_the_one_before(spark, data_dir):
    base = str(data_dir / "sf0.001")
    folders = []
    for _ in range(2):
        counts = jobs.extract_p2p_snapshot(spark, base)
        folders.append(counts.inputFiles()[0].removeprefix("file:").rsplit("/_manifest", 1)[0])
    first, second = folders
    dest = second.rsplit("/", 1)[0]
    assert first != second and first.rsplit("/", 1)[0] == dest
    assert latest_run(spark, dest).rsplit("/", 1)[1] == second.rsplit("/", 1)[1]


def test_a_replay_that_misses_a_change_is_reported(spark):
    archive = [(order, revision, day(revision + 1), note) for order in (1, 2) for revision, note in enumerate(("a", None, "b"))]
    t = P2PTables(spark, {"po_header_archive": spark.createDataFrame(archive, "po_header_id long, revision_num long, last_update_date timestamp_ntz, note string")})
    diffs = p2p.header_revision_diffs(t)
    assert p2p.failed_replays(t, diffs).count() == 0
    incomplete = diffs.where("po_header_id = 1 or revision_num < 2")
    assert [(r.po_header_id, r.replayed.note, r.archived.note) for r in p2p.failed_replays(t, incomplete).collect()] == [(2, None, "b")]
