"""Process discovery over a built log: the directly-follows graph, cycle times, variants and executions.

For every object, its events are ordered by (ts, activity, event_id); each
pair of consecutive events is a directly-follows step of the object's type.
The graph counts steps per (object type, activity, next activity) and the
objects that take them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ocelot.functions.columns import zoneless_micros
from ocelot.operators.changes import with_previous
from ocelot.operators.graphs import nearest_of_each_kind
from ocelot.plans.log import all_ids, object_types_of, relations_with_time, typed_refs
from ocelot.session import written, written_keys

# Width of the time buckets that split one object's events over tasks (one day).
STEP_BUCKET_MICROS = 86_400_000_000

# An object with more events than this has them split over tasks.
BUSY_EVENTS = 1 << 17

# Events whose objects are put in order by one task; a task's memory then stays the same however large the log is.
EVENTS_PER_TASK = 1 << 18

# Width of the time slices that an order's events are sorted in (four weeks).
VARIANT_SLICE_MICROS = 28 * STEP_BUCKET_MICROS


def object_directly_follows(events: DataFrame, bucket_micros: int = STEP_BUCKET_MICROS, busy_events: int = BUSY_EVENTS) -> DataFrame:
    """Directly-follows counts per object type, with step durations.

    Columns: object_type, source_activity, target_activity, steps, objects,
    mean_hours and max_hours (time from an event to the object's next one).
    Events of one time and activity give the same steps in any order, so no ids are moved.
    The few objects with more than ``busy_events`` events are looked up first. Only their
    events are split into time buckets (``bucket_micros`` wide), so an object on a large
    share of all events does not sit in one task; all others are shuffled once. ``events``
    is read several times, so it should be a written table.
    """
    tasks = 8 + events.count() // EVENTS_PER_TASK
    rel = relations_with_time(events).select("object_id", "object_type", "activity", zoneless_micros("ts").alias("_us"))
    busy = written_keys(rel.groupBy("object_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_events).select("object_id"))
    if busy.isEmpty():
        per_object = _steps_per_object(_with_event_before(rel, tasks))
    else:
        bucket = F.floor(F.col("_us") / F.lit(bucket_micros)).cast("long")
        split = with_previous(rel.join(busy, "object_id", "left_semi"), "object_id", ["activity", "_us"], order_by=("_us", "activity"), bucket=bucket)
        whole = _with_event_before(rel.join(busy, "object_id", "left_anti"), tasks)
        per_object = _steps_per_object(whole).unionByName(_steps_per_object(split))
    return per_object.groupBy("object_type", "source_activity", "target_activity").agg(
        F.sum("_steps").alias("steps"),
        F.count(F.lit(1)).alias("objects"),
        (F.sum("_hours") / F.sum("_steps")).alias("mean_hours"),
        F.max("_longest").alias("max_hours"),
    )


def _with_event_before(rel: DataFrame, tasks: int) -> DataFrame:
    in_order = Window.partitionBy("object_id").orderBy("_us", "activity")
    return rel.repartition(tasks, "object_id").withColumn("_prev", F.lag(F.struct("activity", "_us")).over(in_order))


def _steps_per_object(stepped: DataFrame) -> DataFrame:
    # Grouped by object first: its events are in one task already, so only totals are shuffled.
    hours = (F.col("_us") - F.col("_prev._us")) / F.lit(3_600_000_000)
    steps = stepped.where(F.col("_prev").isNotNull()).select(
        "object_type", "object_id",
        F.col("_prev.activity").alias("source_activity"), F.col("activity").alias("target_activity"),
        hours.alias("_hours"),
    )
    return steps.groupBy("object_id", "object_type", "source_activity", "target_activity").agg(
        F.count(F.lit(1)).alias("_steps"), F.sum("_hours").alias("_hours"), F.max("_hours").alias("_longest")
    )


def order_cycle_times(events: DataFrame) -> DataFrame:
    """Per order of the log: first event, first requisition, receipt, invoice and payment times.

    Payments reach an order through its invoices: an invoice belongs to the
    orders listed with it on invoice events. ``days_to_payment`` runs from the
    order's first event to its first payment. Every step is a partial
    aggregation (minimum per key) or a join of per-key minima.
    """
    rel = relations_with_time(events)
    orders = rel.where(F.col("object_type") == "ORDER_OBJS")

    def first(activity: str) -> Column:
        return F.min(F.when(F.col("activity") == activity, F.col("ts")))

    per_order = orders.groupBy(F.col("object_id").alias("order_id")).agg(
        F.min("ts").alias("first_event_ts"),
        first("CREATE PURCHASE REQUISITION").alias("requisition_ts"),
        first("GOODS RECEIPT").alias("first_receipt_ts"),
        first("INVOICE CREATED").alias("first_invoice_ts"),
    )
    invoice_orders = (
        events.where((F.size("invoice_objs") > 0) & (F.size("order_objs") > 0))
        .select(F.explode("invoice_objs").alias("invoice_id"), "order_objs")
        .select("invoice_id", F.explode("order_objs").alias("order_id"))
        .distinct()
    )
    paid = (
        events.where(F.size("payment_objs") > 0)
        .select(F.explode("invoice_objs").alias("invoice_id"), "ts")
        .groupBy("invoice_id").agg(F.min("ts").alias("paid_ts"))
    )
    first_payment = (
        invoice_orders.join(paid, "invoice_id").groupBy("order_id").agg(F.min("paid_ts").alias("first_payment_ts"))
    )
    seconds = zoneless_micros("first_payment_ts") - zoneless_micros("first_event_ts")
    return per_order.join(first_payment, "order_id", "left").withColumn(
        "days_to_payment", (seconds / F.lit(86_400_000_000)).cast("double")
    )


def order_process_variants(flat: DataFrame, slice_micros: int = VARIANT_SLICE_MICROS) -> DataFrame:
    """The distinct activity sequences of orders, and how many orders follow each.

    An order's events are sorted by time, then activity; identical events count
    separately. A sequence is one value however long it is, but its events are sorted in
    time slices (``slice_micros`` wide) spread over tasks, and only their activities are put together.
    """
    slice_of = F.floor(zoneless_micros("ts") / F.lit(slice_micros)).alias("slice")
    steps = flat.select(F.explode("order_objs").alias("order_id"), slice_of, F.struct("ts", "activity").alias("step"))
    slices = steps.groupBy("order_id", "slice").agg(F.sort_array(F.collect_list("step"))["activity"].alias("activities"))
    ordered = F.sort_array(F.collect_list(F.struct("slice", "activities")))
    sequences = slices.groupBy("order_id").agg(F.flatten(ordered["activities"]).alias("activities"))
    return sequences.groupBy("activities").agg(F.count(F.lit(1)).alias("orders"))


def order_process_executions(flat: DataFrame) -> DataFrame:
    """One process execution per order: the requisitions, invoices and payments that belong to it.

    An order leads its execution at distance 0. Objects that share an event are
    linked, vendors apart, which would link everything. An execution takes in the
    nearest objects of each type, so it never reaches another order.
    Columns: order_id, object_id, object_type and distance.
    """
    types = tuple(t for t in object_types_of(flat) if t != "vendor_objs")
    # equal sets of objects count once, however many events have them
    sets = flat.select(F.unhex(F.md5(F.array_join(all_ids(types), "\n"))).alias("group_id"), typed_refs(types).alias("refs")).where(F.size("refs") > 0)
    groups = written(sets.dropDuplicates(["group_id"]).select("group_id", F.inline("refs")).toDF("group_id", "node", "kind"))
    orders = groups.where("kind = 'ORDER_OBJS'").select("node", "kind").distinct()
    return nearest_of_each_kind(groups, orders).toDF("order_id", "object_id", "object_type", "distance")
