"""Rules that the life of an object mostly keeps: which activities follow or precede which others.

An object that has activity ``a`` keeps the rule ``response`` with ``b`` if some
``b`` is at or after its last ``a``, and ``precedence`` if some ``b`` is at or
before its first ``a``. So the first and last time of each activity are all that
is needed of an object, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ocelot.plans.log import object_types_of, typed_refs


def activity_spans(flat: DataFrame) -> DataFrame:
    """Per object, the first and last time of each of its activities, with the number of objects of its type that have it.

    Columns: object_type, object_id and ``spans``, a list of (activity, objects, first_ts, last_ts).
    """
    spans = (
        flat.select("activity", "ts", F.inline(typed_refs(object_types_of(flat))))
        .groupBy("object_type", "object_id", "activity")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    support = spans.groupBy("object_type", "activity").agg(F.count(F.lit(1)).alias("objects"))
    return (
        spans.join(support, ["object_type", "activity"])
        .groupBy("object_type", "object_id")
        .agg(F.collect_list(F.struct("activity", "objects", "first_ts", "last_ts")).alias("spans"))
    )


def _responds(a: Column, b: Column) -> Column:
    return b["last_ts"] >= a["last_ts"]


def _precedes(a: Column, b: Column) -> Column:
    return b["first_ts"] <= a["first_ts"]


def process_rules(spans: DataFrame, least_support: int = 2, least_share: float = 0.9) -> DataFrame:
    """The rules that enough objects are subject to and a large enough share of them keeps.

    An activity that fewer objects have than must keep a rule is left out before pairs are counted.
    Columns: object_type, rule, activity, other_activity, objects (that have the activity) and kept (of them).
    """
    a = F.col("a")
    others = F.filter("spans", lambda b: (b["activity"] != a["activity"]) & (b["objects"] / a["objects"] >= least_share) & (_responds(a, b) | _precedes(a, b)))
    pairs = (
        spans.select("object_type", "spans", F.explode("spans").alias("a"))
        .where(a["objects"] >= least_support)
        .select("object_type", "a", F.explode(others).alias("b"))
        .groupBy("object_type", a["activity"].alias("activity"), F.col("b.activity").alias("other_activity"))
        .agg(F.first(a["objects"]).alias("objects"),
             F.count_if(_responds(a, F.col("b"))).alias("response"), F.count_if(_precedes(a, F.col("b"))).alias("precedence"))
    )
    return (
        pairs.unpivot(["object_type", "activity", "other_activity", "objects"], ["response", "precedence"], "rule", "kept")
        .where(F.col("kept") / F.col("objects") >= least_share)
        .select("object_type", "rule", "activity", "other_activity", "objects", "kept")
    )


def rule_breaks(spans: DataFrame, rules: DataFrame) -> DataFrame:
    """The objects that break each rule: object_type, rule, activity, other_activity and object_id.

    The rules of an activity are one row, so each activity of an object meets one row.
    """
    of_activity = rules.groupBy("object_type", "activity").agg(F.collect_list(F.struct("rule", "other_activity")).alias("rules"))
    a = F.col("a")

    def broken(r: Column) -> Column:
        keeps = F.exists("spans", lambda b: (b["activity"] == r["other_activity"]) & F.when(r["rule"] == "response", _responds(a, b)).otherwise(_precedes(a, b)))
        return ~keeps

    return (
        spans.select("object_type", "object_id", "spans", F.explode("spans").alias("a"))
        .withColumn("activity", a["activity"])
        .join(of_activity, ["object_type", "activity"])
        .select("object_type", "activity", "object_id", F.inline(F.filter("rules", broken)))
        .select("object_type", "rule", "activity", "other_activity", "object_id")
    )
