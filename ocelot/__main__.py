"""Command line: build and export object-centric logs from staged procure-to-pay tables.

    python -m ocelot build   --source /data/p2p --dest /data/ocel [--qualify] [--interactions]
    python -m ocelot export  --log /data/ocel --dest /data/ocel2 --layout tables|records|ocel1 [--format json]
    python -m ocelot run     --source /data/p2p --dest /data/p2p-log
    python -m ocelot refresh --log /data/ocel --source /data/p2p-staged [...] --later /data/p2p-july
    python -m ocelot snapshot --source /data/p2p --dest /data/p2p-staged
    python -m ocelot validate --source /data/p2p --dest /data/quarantine

Under ``spark-submit`` the cluster's session settings apply; run directly,
a local session is used.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    # Under spark-submit the cluster's settings apply; plain python gets a local session.
    return SparkSession.builder.appName("ocelot").getOrCreate()


def _options(args: argparse.Namespace):
    from ocelot.plans.build import BuildOptions

    return BuildOptions(
        min_count=args.min_count,
        qualify_lifecycle=args.qualify,
        object_interactions=args.interactions,
        po_only_actions=args.po_only,
        accept_dmy_dates=args.dmy_dates,
    )


def _build(args: argparse.Namespace, spark: SparkSession) -> str:
    from ocelot.plans.build import build_p2p_log
    from ocelot.sources.tables import load_tables

    return build_p2p_log(load_tables(spark, args.source), args.dest, _options(args))


def _refresh(args: argparse.Namespace, spark: SparkSession) -> str:
    from functools import reduce

    from ocelot.plans.refresh import refresh_log, together
    from ocelot.sources.tables import load_tables

    earlier = reduce(together, [load_tables(spark, source) for source in args.source])
    return refresh_log(earlier, load_tables(spark, args.later), args.log, args.later, _options(args))


def _run(args: argparse.Namespace, spark: SparkSession) -> str:
    from ocelot.plans.build import extract_build_export
    from ocelot.sources.tables import load_tables

    return extract_build_export(load_tables(spark, args.source), args.dest)


def _export(args: argparse.Namespace, spark: SparkSession) -> str:
    from ocelot.plans.build import read_log
    from ocelot.sinks import ocel
    from ocelot.sinks.runs import commit_run, new_run

    log = read_log(spark, args.log)
    run = new_run(args.dest)
    if args.layout == "tables":
        commit_run(spark, run, ocel.write_ocel2_tables(log, run), count_rows=False)
    elif args.layout == "records":
        ocel.write_ocel2_records(log, run, args.format)
    else:
        ocel.write_ocel1(log, run, args.format)
    return run


def _snapshot(args: argparse.Namespace, spark: SparkSession) -> str:
    from ocelot.sources.staging import extract_snapshot
    from ocelot.sources.tables import load_tables

    return extract_snapshot(load_tables(spark, args.source), args.dest)


def _validate(args: argparse.Namespace, spark: SparkSession) -> str:
    from ocelot.sinks.runs import new_run
    from ocelot.sources.tables import load_tables
    from ocelot.sources.validate import validate_tables

    run = new_run(args.dest)
    validate_tables(load_tables(spark, args.source), run).write.mode("errorifexists").parquet(f"{run}/key_health")
    return run


def _add_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--min-count", type=int, default=2, help="minimum support of change labels")
    parser.add_argument("--qualify", action="store_true", help="qualify relations as creation/termination/other")
    parser.add_argument("--interactions", action="store_true", help="add object-to-object interaction edges")
    parser.add_argument("--po-only", action="store_true", help="ignore requisition actions colliding with orders")
    parser.add_argument("--dmy-dates", action="store_true", help="also accept DD-MON-YY schedule dates")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ocelot", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build", help="build the object-centric log from staged tables")
    build.add_argument("--source", required=True, help="folder holding <table>.parquet")
    build.add_argument("--dest", required=True, help="folder that receives the log runs")
    _add_options(build)
    build.set_defaults(run=_build)

    refresh = sub.add_parser("refresh", help="add a later extract to a stored log")
    refresh.add_argument("--log", required=True, help="folder holding the log runs")
    refresh.add_argument("--source", required=True, nargs="+", help="folders of the tables that the log holds")
    refresh.add_argument("--later", required=True, help="folder of the later extract; the log remembers it by this name")
    _add_options(refresh)
    refresh.set_defaults(run=_refresh)

    whole = sub.add_parser("run", help="snapshot the source tables, build the enriched log and export it")
    whole.add_argument("--source", required=True)
    whole.add_argument("--dest", required=True)
    whole.set_defaults(run=_run)

    export = sub.add_parser("export", help="write the current log in an OCEL layout")
    export.add_argument("--log", required=True, help="folder holding the log runs")
    export.add_argument("--dest", required=True, help="folder that receives the export runs")
    export.add_argument("--layout", choices=("tables", "records", "ocel1"), default="tables")
    export.add_argument("--format", default="json", help="record format: json, parquet, orc or xml")
    export.set_defaults(run=_export)

    snapshot = sub.add_parser("snapshot", help="stage a snapshot of the source tables")
    snapshot.add_argument("--source", required=True)
    snapshot.add_argument("--dest", required=True)
    snapshot.set_defaults(run=_snapshot)

    validate = sub.add_parser("validate", help="key health of the source tables, with quarantine")
    validate.add_argument("--source", required=True)
    validate.add_argument("--dest", required=True)
    validate.set_defaults(run=_validate)

    args = parser.parse_args(argv)
    print(args.run(args, _session()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
