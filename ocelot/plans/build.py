"""The whole transform: staged source tables to a written object-centric event log.

:func:`build_p2p_log` checks the source schemas, derives the flat events,
writes them once (cutting the lineage of the eleven extractors), reports
activity counts before and after the null gate, assigns event ids, and
writes events, objects, relations, object changes and, on request, lifecycle
qualifiers and object-to-object edges. All tables of a run land in a new run
folder that becomes current only when its manifest is written, so a rerun
after a stop replaces the log as a whole.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.operators.events import activity_counts, require_values
from ocelot.plans import p2p
from ocelot.plans.log import OcelLog, with_event_ids
from ocelot.sinks.ocel import write_ocel2_tables
from ocelot.sinks.runs import commit_run, latest_run, new_run, run_tables, write_table
from ocelot.sources.staging import extract_snapshot
from ocelot.sources.tables import P2PTables, load_tables

log = logging.getLogger(__name__)

# Tables the default log reads (the distribution archive only for the opt-ins).
DEFAULT_INPUTS = (
    "po_action_history", "po_headers", "po_header_archive", "rcv_transactions", "requisitions",
    "po_distributions", "ap_invoices", "ap_holds", "ap_approvals", "ap_invoice_payments", "ap_payments",
)


@dataclass(frozen=True)
class BuildOptions:
    """Switches of the transform; the defaults give the default log."""

    min_count: int = 2
    qualify_lifecycle: bool = False
    object_interactions: bool = False
    po_only_actions: bool = False
    accept_dmy_dates: bool = False


def _flat_ungated(t: P2PTables, o: BuildOptions, diffs: DataFrame) -> DataFrame:
    return p2p.flat_event_log(t, gate_nulls=False, min_count=o.min_count, po_only=o.po_only_actions,
                              accept_dmy=o.accept_dmy_dates, header_diffs=diffs)


def build_p2p_log(t: P2PTables, dest: str, options: BuildOptions | None = None) -> str:
    """Run the transform and write the log under ``dest``; returns the committed run folder."""
    o = options or BuildOptions()
    spark = t.spark
    t.check_all(DEFAULT_INPUTS)
    run = new_run(dest)
    tables: list[str] = []

    # The header diff is the widest shuffle of the job: write it once and feed
    # both the change events and the object-change history from the copy.
    write_table(p2p.header_revision_diffs(t), run, "header_diffs")
    diffs = spark.read.parquet(f"{run}/header_diffs")
    # Materialize the ungated flat events once: every later table derives from them.
    write_table(_flat_ungated(t, o, diffs), run, "flat_ungated")
    ungated = spark.read.parquet(f"{run}/flat_ungated")
    write_table(activity_counts(ungated), run, "activity_counts_before_gate")
    flat = require_values(ungated)
    write_table(activity_counts(flat), run, "activity_counts")
    _report(spark, run)

    write_table(with_event_ids(flat), run, "events_full")
    events_full = spark.read.parquet(f"{run}/events_full")
    ocel = OcelLog(events_full, p2p.order_attribute_changes(t, diffs), o.qualify_lifecycle, o.object_interactions)

    write_table(ocel.events, run, "events")
    write_table(ocel.objects, run, "objects")
    write_table(ocel.relations, run, "relations")
    write_table(ocel.object_changes, run, "object_changes")
    tables += ["header_diffs", "flat_ungated", "activity_counts_before_gate", "activity_counts", "events_full", "events",
               "objects", "relations", "object_changes"]
    if o.object_interactions:
        write_table(ocel.o2o, run, "o2o")
        tables.append("o2o")
    commit_run(spark, run, tables, count_rows=("events", "objects", "relations", "object_changes"))
    return run


def extract_build_export(t: P2PTables, dest: str) -> str:
    """The whole workflow: snapshot the source tables, build the enriched log, export its relational layout.

    The stages write to ``snapshot``, ``log`` and ``ocel2`` under ``dest``, and each reads
    only the newest committed run of the one before. A stage that was stopped left no
    committed run, so a rerun replaces its output as a whole. Returns the run folder of the export.
    """
    spark = t.spark
    extract_snapshot(t, f"{dest}/snapshot")
    build_p2p_log(load_tables(spark, f"{dest}/snapshot"), f"{dest}/log", BuildOptions(qualify_lifecycle=True, object_interactions=True))
    run = new_run(f"{dest}/ocel2")
    commit_run(spark, run, write_ocel2_tables(read_log(spark, f"{dest}/log"), run), count_rows=False)
    return run


def _report(spark: SparkSession, run: str) -> None:
    # Only the totals reach the driver; the per-activity counts are tables of the run.
    for name in ("activity_counts_before_gate", "activity_counts"):
        row = spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)), F.sum("events")).first()
        log.info("%s: %s activities, %s events", name, row[0], row[1])


def read_log(spark: SparkSession, dest: str) -> OcelLog:
    """The current (newest committed) log under ``dest``."""
    run = latest_run(spark, dest)
    names = run_tables(spark, run)
    return OcelLog(
        spark.read.parquet(f"{run}/events_full"),
        spark.read.parquet(f"{run}/object_changes"),
        qualified="qualifier" in spark.read.parquet(f"{run}/relations").columns,
        with_interactions="o2o" in names,
        relations_table=spark.read.parquet(f"{run}/relations"),
        o2o_table=spark.read.parquet(f"{run}/o2o") if "o2o" in names else None,
        objects_table=spark.read.parquet(f"{run}/objects"),
    )


def read_run_table(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """One table of the current run under ``dest``."""
    return spark.read.parquet(f"{latest_run(spark, dest)}/{name}")
