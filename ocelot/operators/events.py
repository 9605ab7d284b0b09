"""Operators on flat event frames: projection, null gate, union, counts and support."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ocelot.functions.columns import empty_ids, id_list
from ocelot.schemas import OBJECT_TYPES


def project_events(
    df: DataFrame,
    activity: Column,
    ts: Column,
    objects: Mapping[str, Column] | None = None,
    object_types: tuple[str, ...] = OBJECT_TYPES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One flat event per row: activity, time and one id list per object type.

    ``objects`` maps an object type to a list expression; lists are made
    distinct and sorted, and types not given are empty. Columns named in
    ``keep`` are carried along (for a later link join) ahead of the event columns.
    """
    objects = dict(objects or {})
    unknown = set(objects) - set(object_types)
    if unknown:
        raise ValueError(f"unknown object types {sorted(unknown)}")
    cols = [F.col(k) for k in keep]
    cols += [activity.alias("activity"), ts.alias("ts")]
    cols += [(id_list(objects[t]) if t in objects else empty_ids()).alias(t) for t in object_types]
    return df.select(*cols)


def require_values(df: DataFrame, columns: tuple[str, ...] = ("activity", "ts")) -> DataFrame:
    """Drop rows where any listed column is null (the final gate on activity and time)."""
    return df.dropna(how="any", subset=list(columns))


def gate(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Apply the null gate on activity and time when ``enabled``."""
    return require_values(df) if enabled else df


def union_events(*frames: DataFrame, object_types: tuple[str, ...] = OBJECT_TYPES) -> DataFrame:
    """Bag union by column name; lists an input lacks become empty. Nothing is deduplicated."""
    if not frames:
        raise ValueError("union_events needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    cols = [F.col("activity"), F.col("ts")]
    cols += [F.coalesce(F.col(t), empty_ids()).alias(t) if t in out.columns else empty_ids().alias(t) for t in object_types]
    return out.select(*cols)


def activity_counts(events: DataFrame) -> DataFrame:
    """Events per activity (null activities are not counted), most frequent first."""
    return (
        events.where(F.col("activity").isNotNull())
        .groupBy("activity")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("activity"))
    )


def frequent_activities(events: DataFrame, min_count: int = 2) -> DataFrame:
    """Keep events whose activity occurs at least ``min_count`` times in ``events``.

    The support table has one row per distinct activity and is built with a
    partial aggregation, so a dominant activity costs no more than any other.
    """
    support = (
        events.groupBy("activity")
        .agg(F.count(F.lit(1)).alias("_support"))
        .where(F.col("_support") >= min_count)
        .select("activity")
    )
    return events.join(support, "activity", "left_semi")


def order_events(events: DataFrame) -> DataFrame:
    """The total export order of a log's events: time, then activity, then event id."""
    return events.orderBy("ts", "activity", "event_id")
