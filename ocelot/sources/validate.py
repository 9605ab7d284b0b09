"""Key health of the source tables: null keys, exact repeats, conflicting rows.

Rows whose key has a null part are written to a per-table quarantine so
they can be inspected; the counts come from aggregations, so nothing but
one summary row per table reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.schemas import TABLE_KEYS
from ocelot.sinks.runs import write_table
from ocelot.sources.tables import P2PTables


def key_health(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: rows, null_keys, repeated_rows and conflicting_keys of ``df`` under ``key``.

    repeated_rows is rows minus distinct rows (list columns compared whole);
    conflicting_keys counts non-null keys carried by two or more distinct rows.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (
        distinct_rows.where(~null_key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_variants"))
        .agg(F.count(F.when(F.col("_variants") > 1, 1)).alias("conflicting_keys"))
        .withColumn("_one", F.lit(1))
    )
    totals = distinct_rows.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_copies"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ).withColumn("_one", F.lit(1))
    # Both sides are single summary rows; join them on a constant.
    return totals.join(per_key, "_one").drop("_one")


def quarantine(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows with a null part in their key."""
    return df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key]))


def validate_tables(t: P2PTables, run_dir: str | None = None, names: tuple[str, ...] | None = None) -> DataFrame:
    """Key health per source table; with ``run_dir``, quarantine null-key rows as ``quarantine_<table>``."""
    parts = []
    for name in names or tuple(TABLE_KEYS):
        key = TABLE_KEYS[name]
        df = t[name]
        if run_dir is not None:
            write_table(quarantine(df, key), run_dir, f"quarantine_{name}")
        parts.append(key_health(df, key).select(F.lit(name).alias("table_name"), "*"))
    return reduce(lambda a, b: a.unionByName(b), parts)
