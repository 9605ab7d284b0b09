"""The written log: committed runs, reruns, OCEL 2.0 tables and records, the OCEL 1.0 view."""

import datetime as dt

from pyspark.sql import functions as F

from ocelot.functions.columns import unpack_objects
from ocelot.plans.build import BuildOptions, build_p2p_log, read_log, read_run_table
from ocelot.plans.log import OcelLog, with_event_ids
from ocelot.schemas import OBJECT_TYPES, flat_event_schema
from ocelot.sinks import ocel as K
from ocelot.sinks.runs import commit_run, latest_run, new_run, write_table
from ocelot.sources.tables import load_tables


def test_uncommitted_run_is_not_read(spark, scratch):
    first = new_run(scratch)
    write_table(spark.range(3), first, "t")
    commit_run(spark, first, ["t"])
    stopped = new_run(scratch)
    write_table(spark.range(5), stopped, "t")
    assert latest_run(spark, scratch) == first


def test_build_is_repeatable_and_rerun_replaces(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    run1 = build_p2p_log(t, scratch)
    run2 = build_p2p_log(t, scratch)
    assert latest_run(spark, scratch) == run2 != run1
    e1 = {tuple(r) for r in spark.read.parquet(f"{run1}/events").collect()}
    e2 = {tuple(r) for r in read_run_table(spark, scratch, "events").collect()}
    assert e1 == e2 and len(e1) > 0
    before = read_run_table(spark, scratch, "activity_counts_before_gate").agg(F.sum("events")).first()[0]
    after = read_run_table(spark, scratch, "activity_counts").agg(F.sum("events")).first()[0]
    assert before >= after == len(e1)


def test_relations_resolve_to_events_and_objects(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    build_p2p_log(t, scratch, BuildOptions(object_interactions=True))
    log = read_log(spark, scratch)
    rel = log.relations
    assert rel.join(log.events, "event_id", "left_anti").count() == 0
    assert rel.join(log.objects, ["object_id", "object_type"], "left_anti").count() == 0
    assert log.o2o.where(F.col("source_id") >= F.col("target_id")).count() == 0


def small_log(spark, activities):
    rows = [(a, dt.datetime(2024, 1, i + 1), *[["ORDER_1"] if t == "order_objs" else [] for t in OBJECT_TYPES])
            for i, a in enumerate(activities)]
    flat = spark.createDataFrame(rows, flat_event_schema())
    changes = spark.createDataFrame(
        [("ORDER_1", "ORDER_OBJS", dt.datetime(2024, 2, 1), "COMMENTS", "a", "b"),
         ("ORDER_2", "ORDER_OBJS", dt.datetime(2024, 2, 1), "TERMS_ID", "1", "2")],
        "object_id string, object_type string, ts timestamp_ntz, field string, old_value string, new_value string")
    return OcelLog(with_event_ids(flat), changes)


def test_type_map_names_are_short_safe_and_unique(spark, scratch):
    long_a = "Changed " + "+".join(f"FIELD_{i}" for i in range(60))
    acts = [long_a, long_a + "X", "PO APPROVE", "po approve", "INVOICE DUE_DATE"]
    log = small_log(spark, acts)
    run = new_run(scratch)
    commit_run(spark, run, K.write_ocel2_tables(log, run))
    maps = spark.read.parquet(f"{run}/event_map_type").collect()
    names = [r.ocel_type_map for r in maps]
    assert len(set(names)) == len(acts) and all(len(n) <= 60 for n in names)
    assert all(set(n) <= set("abcdefghijklmnopqrstuvwxyz0123456789_") for n in names)
    objects = {r.ocel_id for r in spark.read.parquet(f"{run}/object").collect()}
    assert objects == {"ORDER_1", "ORDER_2"}
    per_type = spark.read.parquet(f"{run}/event_by_type")
    assert per_type.select("ocel_type_map").distinct().count() == len(acts)


def test_object_rows_have_one_column_per_changed_field(spark, scratch):
    run = new_run(scratch)
    K.write_ocel2_tables(small_log(spark, ["A"]), run)
    rows = spark.read.parquet(f"{run}/object_by_type").select("ocel_id", "ocel_time", "ocel_changed_field", "COMMENTS", "TERMS_ID").collect()
    changed = dt.datetime(2024, 2, 1)
    assert {tuple(r) for r in rows} == {
        ("ORDER_1", None, None, None, None), ("ORDER_2", None, None, None, None),
        ("ORDER_1", changed, "COMMENTS", "b", None), ("ORDER_2", changed, "TERMS_ID", None, "2")}


def test_records_round_trip_json_and_xml(spark, scratch):
    log = small_log(spark, ["A", "B"])
    for fmt in ("json", "xml"):
        out = f"{scratch}/{fmt}"
        K.write_ocel2_records(log, out, fmt)
        ev = K.read_records(spark, f"{out}/events", fmt, K.EVENT_RECORD_SCHEMA, "event").collect()
        assert sorted(r.type for r in ev) == ["A", "B"]
        assert all([x.objectId for x in r.relationships] == ["ORDER_1"] for r in ev)
        obj = K.read_records(spark, f"{out}/objects", fmt, K.OBJECT_RECORD_SCHEMA, "object").collect()
        attrs = {r.id: [(a.name, a.value) for a in (r.attributes or [])] for r in obj}
        assert attrs == {"ORDER_1": [("COMMENTS", "b")], "ORDER_2": [("TERMS_ID", "2")]}


def test_ocel1_view_and_packed_csv(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    dest = f"{scratch}/log"
    build_p2p_log(t, dest)
    log = read_log(spark, dest)
    flat = read_run_table(spark, dest, "flat_ungated").dropna(subset=["activity", "ts"])
    K.write_ocel1(log, f"{scratch}/v1", "json")
    ev = K.read_records(spark, f"{scratch}/v1/events", "json", K.OCEL1_EVENT_SCHEMA, "event")
    assert ev.count() == log.events.count()
    csv = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .csv(f"{scratch}/v1/flat_csv"))
    back = csv.select(*[unpack_objects(t).alias(t) for t in OBJECT_TYPES])
    orig = flat.select(*OBJECT_TYPES)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_stored_event_ids_take_less_than_their_text(spark, scratch):
    from pathlib import Path

    write_table(spark.range(20_000).selectExpr("sha2(string(id), 256) AS event_id").coalesce(1), scratch, "t")
    assert sum(f.stat().st_size for f in Path(scratch, "t").glob("*.parquet")) < 20_000 * 45
