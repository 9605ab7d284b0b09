"""Link operators: key pairs, semi-joins and related-object lists per key.

A link table is a two-column frame ``(key, ids)`` with one row per key and a
sorted, distinct ``array<string>`` of object ids. Link tables are aggregated
before they are joined, so attaching one never multiplies event rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ocelot.functions.columns import empty_ids, object_ref


def link_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Narrow a table to a key pair whose both ends are known; repeated pairs stay."""
    return df.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def restrict_to_referenced(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is some non-null ``other_key`` of ``other``.

    A semi-join: each row of ``df`` appears at most once however many rows of
    ``other`` match it. The referenced keys are made distinct first (a partial
    aggregation), so a key named by many rows of ``other`` is shuffled once.
    """
    refs = other.select(F.col(other_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(refs, key, "left_semi")


def collect_links(df: DataFrame, key: str, target: str | Column, prefix: str, name: str) -> DataFrame:
    """Distinct related ids per key: ``(key, name)`` with ``name`` = sorted ``prefix + target``.

    Only keys with at least one non-null target appear. The set is built by a
    partial aggregation, so repeats collapse before the shuffle.
    """
    tgt = F.col(target) if isinstance(target, str) else target
    return (
        df.select(F.col(key), object_ref(prefix, tgt).alias("_ref"))
        .where(F.col(key).isNotNull() & F.col("_ref").isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("_ref")).alias(name))
    )


def attach_objects(events: DataFrame, links: DataFrame, key: str, name: str, drop_key: bool = True) -> DataFrame:
    """Add a related-object list to each event by ``key``; unmatched events get an empty list.

    ``links`` has one row per key, so the row count never changes. When the
    events already hold a list named ``name`` the two are merged.
    """
    renamed = links.withColumnRenamed(name, "_linked")
    out = events.join(renamed, key, "left")
    linked = F.coalesce(F.col("_linked"), empty_ids())
    if name in events.columns:
        linked = F.sort_array(F.array_distinct(F.concat(F.col(name), linked)))
    out = out.withColumn(name, linked).drop("_linked")
    return out.drop(key) if drop_key else out


def bridge_links(
    first: DataFrame, key: str, via: str, second: DataFrame, target: str, prefix: str, name: str
) -> DataFrame:
    """Two hops: ``key -> via`` in ``first``, ``via -> target`` in ``second``.

    One row per key that has a non-null ``via``; the list holds the distinct
    targets reached, empty when every ``via`` is unknown to ``second``. The
    second hop is first aggregated to one id set per ``via`` (a partial
    aggregation, partitioned by ``via``), so the join shuffles only the hops.
    """
    ends = collect_links(second, via, target, prefix, "_ends")
    return (
        link_pairs(first, key, via)
        .join(ends, via, "left")
        .groupBy(key)
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("_ends")))).alias(name))
    )


def first_link(df: DataFrame, key: str, target: str, order_by: str) -> DataFrame:
    """Per key, the non-null target of the row with the smallest ``order_by``.

    Rows with null ``order_by`` come after all others; ties go to the smaller
    target. Built with ``min_by`` in a partial aggregation, not a window.
    """
    rank = F.struct(F.col(order_by).isNull(), F.col(order_by), F.col(target))
    return (
        df.where(F.col(key).isNotNull() & F.col(target).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.col(target), rank).alias(target))
    )


def last_link(df: DataFrame, key: str, target: str, order_by: str) -> DataFrame:
    """Per key, the target of the row with the greatest ``(order_by, target)``.

    Rows with a null key, target or ``order_by`` take no part.
    """
    rank = F.struct(F.col(order_by), F.col(target))
    return (
        df.where(F.col(key).isNotNull() & F.col(target).isNotNull() & F.col(order_by).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(target), rank).alias(target))
    )
