"""Predictions of late payments against counts by hand and held-out invoices. The hand-worked rows are made up for the tests."""

import datetime as dt

import pytest

from ocelot import jobs
from ocelot.plans.late_payments import predict_late
from ocelot.sinks.runs import latest_run

SCHEMA = "invoice_id long, deadline_ts timestamp_ntz, created_ts timestamp_ntz, days long, kind string, late boolean"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_only_earlier_deadlines_count(spark):
    past = [(k, day(-1), day(-31), 30, "A", k < 3) for k in range(8)]
    # created before, due after: neither learned from nor scored
    between = [(k, day(9), day(-21), 30, "A", True) for k in range(10, 30)]
    new = [(50, day(31), day(1), 30, "A", None), (51, day(31), day(1), 30, "never seen", False), (52, day(8), day(1), 7, "", True), (53, day(30), day(0), 30, "A", True)]
    found = {r.invoice_id: r for r in predict_late(spark.createDataFrame(past + between + new, SCHEMA), "2024-01-01 00:00:00").collect()}
    assert set(found) == {50, 51, 52, 53}
    assert found[51].late_probability == pytest.approx(4 / 10) and found[52].late_probability == pytest.approx(0.5)
    # three of eight were late where 0.4 of them were expected to be
    odds = (4 / 6) * (3.5 / 5.5) / (3.7 / 5.3)
    assert found[50].late_probability == pytest.approx(odds / (1 + odds)) and found[50].late is None
    assert predict_late(spark.createDataFrame([], SCHEMA), "2024-01-01 00:00:00").count() == 0


def test_predictions_beat_the_share_by_days(spark, data_dir):
    base = str(data_dir / "sf0.1")
    got = jobs.predict_late_payments(spark, base)
    assert got.where("late_probability > 0 and late_probability < 1").count() == got.count() > 1000
    run = latest_run(spark, got.inputFiles()[0].rsplit("/run-", 1)[0])
    report = spark.read.parquet(f"{run}/log_loss").first()
    assert report.deadlines > 1000 and report.log_loss < report.log_loss_by_days
