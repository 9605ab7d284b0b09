"""Run folders: each write goes to a new folder that becomes visible only when committed.

A job writes every table of one run under ``<dest>/run-<id>/`` and then
writes a small manifest. Readers take the newest run that has a manifest, so
a run stopped half-way is never read, and a rerun replaces the previous
output as a whole. Nothing is deleted: older runs stay until the owner
removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.session import STORED_AS

MANIFEST = "_manifest"


def new_run(dest: str) -> str:
    """A fresh run folder under ``dest``; ids sort by start time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{dest.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def run_id(run_dir: str) -> str:
    return run_dir.rstrip("/").rsplit("/", 1)[-1]


def commit_run(spark: SparkSession, run_dir: str, tables: list[str],
               count_rows: bool | Collection[str] = True) -> DataFrame:
    """Write the manifest that makes ``run_dir`` the current run of its destination.

    The manifest lists the tables of the run, with row counts for the tables
    named in ``count_rows`` (or all, or none), taken from the written files'
    footers at one small job per table.
    """
    counted = set(tables) if count_rows is True else set(count_rows or ())
    return commit_tables(spark, run_dir, [(name, spark.read.parquet(f"{run_dir}/{name}").count() if name in counted else None) for name in tables])


def commit_tables(spark: SparkSession, run_dir: str, tables: Iterable[tuple[str, int | None]]) -> DataFrame:
    """Write the manifest of a run whose tables have the given rows, null where they were not counted."""
    manifest = spark.createDataFrame([(run_id(run_dir), *table) for table in tables], "run_id string, table_name string, rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{run_dir}/{MANIFEST}")
    return manifest


def latest_run(spark: SparkSession, dest: str) -> str:
    """The newest committed run folder under ``dest``."""
    manifests = spark.read.schema("run_id string, table_name string, rows bigint").json(
        f"{dest.rstrip('/')}/run-*/{MANIFEST}"
    )
    newest = manifests.agg(F.max("run_id")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no committed run under {dest}")
    return f"{dest.rstrip('/')}/{newest}"


def run_tables(spark: SparkSession, run_dir: str) -> set[str]:
    """Names of the tables of a committed run."""
    return {r[0] for r in spark.read.json(f"{run_dir}/{MANIFEST}").select("table_name").collect()}


def write_table(df: DataFrame, run_dir: str, name: str, partition_by: str | None = None, rebalanced: bool = False) -> str:
    """Write one table of a run as Parquet; the run folder is new, so nothing is overwritten.

    A partitioned table is first rebalanced on its partition column: AQE then
    packs small partitions together and splits a dominant one, so each
    partition folder gets a few well-sized files instead of one per task. With
    ``rebalanced``, the caller has done that.
    """
    path = f"{run_dir}/{name}"
    if partition_by and not rebalanced:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists").option("compression", STORED_AS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path
