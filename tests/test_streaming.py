"""Streams: final results equal the batch extractors, across late files, stops and restarts."""

import os

from pyspark.sql import functions as F

from ocelot.plans import p2p
from ocelot.sources.tables import load_tables
from ocelot.streaming import events as S
from ocelot.streaming import order_changes as O
from tests.compare import normalize


def bag(df):
    from collections import Counter

    return Counter(normalize(tuple(r)) for r in df.collect())


def split_into_files(spark, df, folder, parts):
    # Rows arrive in several files, out of time order: shuffled by a hash of the row.
    for i in range(parts):
        chunk = df.where(F.abs(F.xxhash64(*df.columns)) % parts == i)
        chunk.write.mode("errorifexists").parquet(f"{folder}/part_{i}")


def move_in(folder, dest, names):
    os.makedirs(dest, exist_ok=True)
    for n in names:
        for f in os.listdir(f"{folder}/{n}"):
            if f.endswith(".parquet"):
                os.link(f"{folder}/{n}/{f}", f"{dest}/{n}_{f}")


def test_goods_receipts_stop_restart_late_files(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    split_into_files(spark, t["rcv_transactions"], f"{scratch}/parts", 3)
    live = f"{scratch}/live"
    move_in(f"{scratch}/parts", live, ["part_2"])
    src = S.read_stream(spark, live, "rcv_transactions", max_files_per_trigger=1)
    S.start_file_sink(S.goods_receipt_stream(src), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    first = spark.read.parquet(f"{scratch}/out").count()
    move_in(f"{scratch}/parts", live, ["part_0", "part_1"])
    src = S.read_stream(spark, live, "rcv_transactions", max_files_per_trigger=1)
    S.start_file_sink(S.goods_receipt_stream(src), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = bag(spark.read.parquet(f"{scratch}/out"))
    assert 0 < first < sum(got.values())
    assert got == bag(p2p.goods_receipt_events(t))


def test_approvals_stream_equals_batch(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    split_into_files(spark, t["ap_approvals"], f"{scratch}/parts", 2)
    move_in(f"{scratch}/parts", f"{scratch}/live", ["part_0", "part_1"])
    src = S.read_stream(spark, f"{scratch}/live", "ap_approvals", max_files_per_trigger=1)
    S.start_file_sink(S.approval_stream(src, t), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert bag(spark.read.parquet(f"{scratch}/out")) == bag(p2p.invoice_approval_events(t))


def test_payment_stream_restart_and_replay(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    split_into_files(spark, t["ap_payments"], f"{scratch}/parts", 3)
    live = f"{scratch}/live"
    move_in(f"{scratch}/parts", live, ["part_1"])
    src = S.read_stream(spark, live, "ap_payments", max_files_per_trigger=1)
    S.start_payment_stream(src, t, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    move_in(f"{scratch}/parts", live, ["part_0", "part_2"])
    src = S.read_stream(spark, live, "ap_payments", max_files_per_trigger=1)
    S.start_payment_stream(src, t, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = bag(S.read_payment_sink(spark, f"{scratch}/out"))
    assert got == bag(p2p.payment_events(t))


def test_order_changes_with_late_revisions_restarts_and_replays(spark, data_dir, scratch, monkeypatch):
    # every second batch is written whole
    monkeypatch.setattr(O, "BATCHES_KEPT", 2)
    t = load_tables(spark, str(data_dir / "odd"))
    # exact repeats of some revisions arrive in other files
    again = t["po_header_archive"].where("po_header_id % 5 = 0").withColumn("note_to_vendor", F.col("note_to_vendor"))
    split_into_files(spark, t["po_header_archive"], f"{scratch}/parts", 4)
    again.coalesce(1).write.parquet(f"{scratch}/parts/again")
    live, out = f"{scratch}/live", f"{scratch}/out"
    for names in (["part_3", "part_1"], ["part_0", "again", "part_2"]):
        move_in(f"{scratch}/parts", live, names)
        src = S.read_stream(spark, live, "po_header_archive", max_files_per_trigger=1)
        O.start_order_change_stream(src, t["po_headers"], out, f"{scratch}/ck").awaitTermination()
    assert bag(O.read_order_changes(spark, out)) == bag(p2p.header_revision_diffs(t))
    assert bag(O.read_change_events(spark, out)) == bag(p2p.order_change_events(t))
    batches = O.committed_batches(spark, out).paths
    assert len(batches) <= 2
    O.write_changes(t["po_header_archive"], batches[-1][0], t["po_headers"], out)
    assert O.committed_batches(spark, out).paths == batches
