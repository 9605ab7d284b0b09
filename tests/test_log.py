"""Event ids, objects, relations, lifecycle qualifiers, interactions and export order."""

import datetime as dt
import hashlib
import itertools

from pyspark.sql import functions as F

from ocelot.operators.events import union_events
from ocelot.plans import log as L
from ocelot.schemas import OBJECT_TYPES, flat_event_schema


def flat(spark, rows):
    full = []
    for activity, ts, lists in rows:
        full.append((activity, ts, *[sorted(lists.get(t, [])) for t in OBJECT_TYPES]))
    return spark.createDataFrame(full, flat_event_schema())


T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3, 4, 5, 6, 7)

ROWS = [
    ("INVOICE CREATED", T1, {"invoice_objs": ["INVOICE_1"], "order_objs": ["ORDER_10", "ORDER_9"], "vendor_objs": ["VENDOR_3"]}),
    ("INVOICE HELD", T2, {"invoice_objs": ["INVOICE_1"], "order_objs": ["ORDER_10", "ORDER_9"]}),
    ("INVOICE HELD", T2, {"invoice_objs": ["INVOICE_1"], "order_objs": ["ORDER_10", "ORDER_9"]}),
    ("GOODS RECEIPT", T3, {"order_objs": ["ORDER_9"]}),
    ("PAYMENT CREATED", T3, {}),
]


def expected_id(activity, ts, ids, n):
    text = "\n".join([activity, ts.strftime("%Y-%m-%d %H:%M:%S.%f"), *sorted(ids)])
    return hashlib.sha256(text.encode()).hexdigest() + f"-{n}"


def test_event_ids_follow_the_content_rule(spark):
    ev = L.with_event_ids(flat(spark, ROWS)).collect()
    got = sorted(r.event_id for r in ev)
    want = sorted(
        [expected_id("INVOICE CREATED", T1, ["INVOICE_1", "ORDER_10", "ORDER_9", "VENDOR_3"], 1),
         expected_id("INVOICE HELD", T2, ["INVOICE_1", "ORDER_10", "ORDER_9"], 1),
         expected_id("INVOICE HELD", T2, ["INVOICE_1", "ORDER_10", "ORDER_9"], 2),
         expected_id("GOODS RECEIPT", T3, ["ORDER_9"], 1),
         expected_id("PAYMENT CREATED", T3, [], 1)]
    )
    assert got == want


def test_event_ids_do_not_depend_on_partitioning(spark, data_dir):
    from ocelot.plans.p2p import flat_event_log
    from ocelot.sources.tables import load_tables

    f = flat_event_log(load_tables(spark, str(data_dir / "sf0.001"))).cache()
    a = sorted(r[0] for r in L.with_event_ids(f.repartition(1)).select("event_id").collect())
    b = sorted(r[0] for r in L.with_event_ids(f.repartition(13).orderBy(F.rand(7))).select("event_id").collect())
    assert a == b and len(a) == len(set(a)) == f.count()


def test_objects_and_relations(spark):
    ev = L.with_event_ids(flat(spark, ROWS))
    objs = {(r.object_id, r.object_type) for r in L.log_objects(ev).collect()}
    assert objs == {("INVOICE_1", "INVOICE_OBJS"), ("ORDER_10", "ORDER_OBJS"), ("ORDER_9", "ORDER_OBJS"),
                    ("VENDOR_3", "VENDOR_OBJS")}
    rel = L.log_relations(ev).collect()
    assert len(rel) == 4 + 3 + 3 + 1 and all(r.qualifier is None for r in rel)


def brute_force_lifecycle(ev_rows):
    per_obj = {}
    for r in ev_rows:
        for t in OBJECT_TYPES:
            for o in r[t]:
                per_obj.setdefault(o, []).append((r.ts, r.activity, r.event_id))
    out = {}
    for o, evs in per_obj.items():
        evs.sort()
        for i, e in enumerate(evs):
            out[(e[2], o)] = "creation" if i == 0 else ("termination" if i == len(evs) - 1 else "other")
    return out


def test_qualify_lifecycle_matches_brute_force(spark, data_dir):
    from ocelot.plans.p2p import flat_event_log
    from ocelot.sources.tables import load_tables

    ev = L.with_event_ids(flat_event_log(load_tables(spark, str(data_dir / "sf0.001")))).cache()
    got = {(r.event_id, r.object_id): r.qualifier for r in L.qualify_lifecycle(ev).collect()}
    assert got == brute_force_lifecycle(ev.collect())


def test_object_interactions_match_brute_force(spark):
    ev = L.with_event_ids(flat(spark, ROWS))
    got = {(r.source_id, r.target_id) for r in L.object_interactions(ev).collect()}
    want = set()
    for r in ev.collect():
        ids = sorted(set(itertools.chain(*[r[t] for t in OBJECT_TYPES])))
        want |= set(itertools.combinations(ids, 2))
    assert got == want and len(want) == 6


def test_ordered_positions_are_a_total_order(spark):
    ev = L.with_event_ids(flat(spark, ROWS * 3).repartition(4))
    rows = L.ordered_positions(ev).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    by_pos = [r for r in sorted(rows, key=lambda r: r.position)]
    keys = [(r.ts, r.activity, r.event_id) for r in by_pos]
    assert keys == sorted(keys)


def test_union_fills_missing_lists(spark):
    a = spark.createDataFrame([("X", T1, ["ORDER_1"])], "activity string, ts timestamp_ntz, order_objs array<string>")
    b = spark.createDataFrame([("Y", T2, ["REQ_1"])], "activity string, ts timestamp_ntz, req_objs array<string>")
    rows = union_events(a, b).collect()
    assert rows[0].req_objs == [] and rows[1].order_objs == [] and rows[1].req_objs == ["REQ_1"]


def test_object_interactions_large_event(spark):
    # One event naming 60 invoices next to small ones: every pair once, none dropped.
    big = ("PAYMENT CREATED", T1, {"invoice_objs": [f"INVOICE_{i}" for i in range(60)], "payment_objs": ["PAYMENT_1"]})
    ev = L.with_event_ids(flat(spark, ROWS + [big]))
    got = {(r.source_id, r.target_id) for r in L.object_interactions(ev).collect()}
    want = set()
    for r in ev.collect():
        ids = sorted(set(itertools.chain(*[r[t] for t in OBJECT_TYPES])))
        want |= set(itertools.combinations(ids, 2))
    assert got == want and len(want) == 6 + 61 * 60 // 2


def test_many_copies_are_numbered_in_slices(spark, monkeypatch):
    monkeypatch.setattr(L, "NUMBERING_SLICE", 3)
    ev = L.with_event_ids(flat(spark, [ROWS[3]] * 8 + ROWS[:3]))
    copies = sorted(int(r.event_id.rsplit("-", 1)[1]) for r in ev.where("activity = 'GOODS RECEIPT'").collect())
    assert copies == list(range(1, 9)) and ev.count() == 11


def test_events_are_grouped_without_their_hex_key(spark):
    plan = L.with_event_ids(flat(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(activity" in plan


def test_packed_ids_keep_text_and_order(spark):
    ids = [hashlib.sha256(str(i).encode()).hexdigest() + f"-{n}" for i in range(20) for n in (1, 2, 10)]
    rows = spark.createDataFrame([(i,) for i in ids], "event_id string").select(L.packed_id("event_id").alias("p"))
    assert [r[0] for r in rows.orderBy("p").select(L.unpacked_id("p")).collect()] == sorted(ids)
    other = spark.createDataFrame([("e-1",)], "event_id string").select(L.packed_id("event_id").alias("p"))
    assert other.select(L.unpacked_id("p")).first()[0] == "e-1"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_without_copies_are_not_shuffled(spark, scratch):
    flat(spark, ROWS * 2 + [("PAYMENT CREATED", T1, {})]).write.parquet(f"{scratch}/flat")
    ev = L.with_event_ids(spark.read.parquet(f"{scratch}/flat"))
    single, copies = plan_of(ev).split("LeftSemi")[0], ev.where("event_id not like '%-1'").count()
    assert "LeftAnti" in single and "hashpartitioning" not in single.split("LeftAnti")[0] and copies == 6
    assert "SortMergeJoin" not in plan_of(ev)


def test_copies_are_found_when_repeated_events_are_many(spark, monkeypatch):
    from ocelot import session

    monkeypatch.setattr(session, "FEW_KEYS", 0)
    ids = [r.event_id for r in L.with_event_ids(flat(spark, ROWS * 3)).collect()]
    assert len(set(ids)) == len(ids) == 15 and sum(i.endswith("-6") for i in ids) == 1


def test_events_with_one_short_number_stay_apart(spark, monkeypatch):
    want = sorted(r.event_id for r in L.with_event_ids(flat(spark, ROWS)).collect())
    monkeypatch.setattr(L, "CONTENT_NUMBERS", 1)
    assert sorted(r.event_id for r in L.with_event_ids(flat(spark, ROWS)).collect()) == want


def test_only_the_gone_events_are_left_out(spark):
    ids = ["00000000a-1", "00000000a-2", "00000000b-1", "11111111c-1"]
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "event_id string, n int")
    left = L.without_events(df, df.where("n = 1").select("event_id"))
    assert sorted(r.n for r in left.collect()) == [0, 2, 3]
    assert plan_of(left).count("SortMergeJoin") == 1  # of the events that begin like a gone one


def test_lifecycle_of_copies_follows_their_numbers(spark):
    ev = L.with_event_ids(flat(spark, [ROWS[1]] * 12)).cache()
    assert {(r.event_id, r.object_id): r.qualifier for r in L.qualify_lifecycle(ev).collect()} == brute_force_lifecycle(ev.collect())
