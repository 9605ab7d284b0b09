"""The directly-follows graph: hand-worked steps, busy objects, and what its shuffles carry."""

import datetime as dt

from ocelot.plans.discovery import object_directly_follows
from ocelot.session import written


def _events(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        ("a", "CREATE", day, ["ORDER_1"], ["VENDOR_1"]),
        ("b", "APPROVE", day + dt.timedelta(hours=2), ["ORDER_1"], ["VENDOR_1"]),
        ("c", "CREATE", day + dt.timedelta(days=3), ["ORDER_2"], ["VENDOR_1"]),
        ("e", "APPROVE", day + dt.timedelta(days=3, hours=4), ["ORDER_2"], []),
        ("d", "APPROVE", day + dt.timedelta(days=3, hours=4), ["ORDER_2"], []),
    ]
    schema = "event_id string, activity string, ts timestamp_ntz, order_objs array<string>, vendor_objs array<string>"
    return written(spark.createDataFrame(rows, schema))


EXPECTED = {
    ("ORDER_OBJS", "CREATE", "APPROVE", 2, 2, 3.0, 4.0),
    ("ORDER_OBJS", "APPROVE", "APPROVE", 1, 1, 0.0, 0.0),
    ("VENDOR_OBJS", "CREATE", "APPROVE", 1, 1, 2.0, 2.0),
    ("VENDOR_OBJS", "APPROVE", "CREATE", 1, 1, 70.0, 70.0),
}


def test_steps_are_counted_per_object_type(spark):
    assert {tuple(r) for r in object_directly_follows(_events(spark)).collect()} == EXPECTED


def test_objects_split_over_tasks_give_the_same_steps(spark):
    for busy in (0, 2):
        assert {tuple(r) for r in object_directly_follows(_events(spark), busy_events=busy).collect()} == EXPECTED


def test_shuffles_carry_no_event_ids_and_events_move_once(spark):
    plan = object_directly_follows(_events(spark))._jdf.queryExecution().executedPlan().toString()
    assert "event_id" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
