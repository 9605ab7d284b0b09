"""Plan checks: no Python UDFs or Cartesian products, filters reach the scans, links join once."""

import pytest

from pyspark.sql import functions as F

from ocelot import jobs
from ocelot.operators.links import attach_objects, collect_links
from ocelot.session import written


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def analyzed_text(df) -> str:
    # The analyzed plan, before cached frames of other tests could stand in for parts of it.
    return df._jdf.queryExecution().analyzed().toString()


NAMES = ["flat_event_log", "log_relations", "qualify_lifecycle", "object_interactions", "header_revision_diffs",
         "payment_events", "order_action_events", "requisition_events"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_cartesian(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_receipt_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(jobs.goods_receipt_events(spark, str(data_dir / "sf0.001")))
    pushed = text[text.index("PushedFilters"):].split("]", 1)[0]
    for f in ("EqualTo(transaction_type,RECEIVE)", "IsNotNull(po_header_id)"):
        assert f in pushed


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.goods_receipt_events(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<transaction_type:string,creation_date:timestamp_ntz,po_header_id:bigint>" in text


def test_flat_log_joins_each_link_table_once(spark, data_dir):
    text = analyzed_text(jobs.flat_event_log(spark, str(data_dir / "sf0.001")))
    # Order vendors, invoice orders and payment invoices are each written once and joined once for the whole log.
    assert text.count("collect_set(") == 0 and text.count("Join LeftOuter") == 3


def test_events_of_a_hot_key_are_split_over_tasks(spark):
    # made-up events, half of which name order 7; the small limits stand for a large table
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        events = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 1000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("activity"))
        links = collect_links(spark.range(2000).select((F.col("id") % 1000).alias("k"), "id"), "k", "id", "V_", "vendor_objs")
        joined = attach_objects(events, written(links), "k", "vendor_objs", drop_key=False)
        hot = [r for r in joined.select("k", "activity", "vendor_objs", F.spark_partition_id().alias("task")).collect() if r.k == 7]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(hot) == 100_200 and all(r.vendor_objs == ["V_1007", "V_7"] for r in hot)
    assert len({r.task for r in hot}) > 4


SINGLE_PARTITION_CHECKED = NAMES + ["object_directly_follows", "order_cycle_times", "object_lifecycle_spans",
                                    "activity_object_type_counts", "ignored_only_revisions", "distribution_first_order",
                                    "requisition_line_last_order", "dangling_payment_links"]


@pytest.mark.parametrize("name", SINGLE_PARTITION_CHECKED)
def test_no_single_partition_exchange(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "SinglePartition" not in text
