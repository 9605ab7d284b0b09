"""Tables as folders, replayed batches, session time zones, and snapshot, build and export in a row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ocelot import jobs
from ocelot.functions.columns import ts_text, zoneless_micros
from ocelot.plans import p2p
from ocelot.plans.build import BuildOptions, build_p2p_log, extract_build_export, read_log, read_run_table
from ocelot.sinks.runs import new_run
from ocelot.sources.staging import extract_snapshot
from ocelot.sources.tables import load_tables
from ocelot.streaming import events as S
from tests.test_streaming import bag


def test_streams_read_a_table_that_is_a_folder(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    t["rcv_transactions"].repartition(3).write.parquet(f"{scratch}/rcv_transactions.parquet")
    assert bag(jobs.stream_goods_receipt_events(spark, scratch)) == bag(p2p.goods_receipt_events(t))


def test_a_payment_batch_left_without_commit_is_written_once(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    expected = p2p.payment_events(t)
    expected.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/out/batch_id=0/attempt=stopped")
    stream = S.stream_table(spark, str(data_dir / "sf0.001"), "ap_payments")
    S.start_payment_stream(stream, t, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert bag(S.read_payment_sink(spark, f"{scratch}/out")) == bag(expected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_zoneless_times_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("select explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-03-10 03:30:00.25')) as ts")
        rows = times.select(ts_text("ts"), zoneless_micros("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    first = int((dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert [tuple(r) for r in rows] == [("2024-03-10 02:30:00.000000", first), ("2024-03-10 03:30:00.250000", first + 3_600_250_000)]


def test_the_whole_workflow_after_a_stop(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    # what a run leaves that was stopped in its second stage: a whole snapshot and part of a log, not committed
    extract_snapshot(t, f"{scratch}/snapshot")
    spark.range(5).write.parquet(f"{new_run(f'{scratch}/log')}/events")
    export = extract_build_export(t, scratch)
    direct = f"{scratch}-direct"
    build_p2p_log(t, direct, BuildOptions(qualify_lifecycle=True, object_interactions=True))
    for name, exported in (("relations", "event_object"), ("o2o", "object_object")):
        want = read_run_table(spark, direct, name).drop("object_type")
        assert bag(spark.read.parquet(f"{export}/{exported}")) == bag(want)


def test_a_log_built_from_a_snapshot_keeps_qualifiers_and_edges(spark, data_dir, scratch):
    extract_snapshot(load_tables(spark, str(data_dir / "sf0.001")), f"{scratch}/staged")
    build_p2p_log(load_tables(spark, f"{scratch}/staged"), f"{scratch}/log", BuildOptions(qualify_lifecycle=True, object_interactions=True))
    log = read_log(spark, f"{scratch}/log")
    assert log.relations.where(F.col("qualifier") == "creation").count() == log.objects.count()
    assert log.o2o.count() > 0
