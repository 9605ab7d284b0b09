"""Bringing a stored log up to date with a later extract, without building it anew.

An extract only adds rows to the source tables. Most of its rows add events of
their own. Some also change events of earlier rows: a new vendor on an order, an
order's first invoice, a late revision, or an invoice payment that arrives after
its payment. For the orders, invoices and payments with such a change, the
events are worked out twice, from the earlier rows and from all rows, and the
difference is applied to the stored log. All other stored events are carried over as they are.

An event id says how many equal events there are, so equal events are counted
in the stored log before ids are added or removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.functions.columns import object_ref
from ocelot.operators.events import activity_counts, require_values
from ocelot.plans import log as L
from ocelot.plans import p2p
from ocelot.plans.build import DEFAULT_INPUTS, BuildOptions
from ocelot.schemas import OBJECT_TYPES, PREFIX
from ocelot.session import written
from ocelot.sinks.runs import commit_run, latest_run, new_run, run_tables, write_table
from ocelot.sources.tables import P2PTables

# The time by which a row belongs to an extract, where it is not last_update_date.
EXTRACT_TIME = {"rcv_transactions": "creation_date"}


def split_extracts(t: P2PTables, at: str) -> tuple[P2PTables, P2PTables]:
    """The rows last updated before the time ``at``, and all others, undated ones included."""
    earlier, later = {}, {}
    for name in DEFAULT_INPUTS:
        before = F.coalesce(F.col(EXTRACT_TIME.get(name, "last_update_date")) < F.lit(at).cast("timestamp_ntz"), F.lit(False))
        earlier[name], later[name] = t[name].where(before), t[name].where(~before)
    return P2PTables(t.spark, earlier), P2PTables(t.spark, later)


def together(earlier: P2PTables, later: P2PTables) -> P2PTables:
    """The rows of both extracts; a column that one of them lacks is null there."""
    return P2PTables(earlier.spark, {name: earlier[name].unionByName(later[name], allowMissingColumns=True) for name in DEFAULT_INPUTS})


def _keys(*frames: DataFrame) -> DataFrame:
    # The first column of each frame, as one set of keys.
    return reduce(DataFrame.union, [f.select(F.col(f.columns[0]).alias("key")) for f in frames]).where("key is not null").distinct()


def _with(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return df.join(keys.withColumnRenamed("key", column), column, "left_semi")


def _without(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return df.join(keys.withColumnRenamed("key", column), column, "left_anti")


def _scoped(t: P2PTables, keys: DataFrame, columns: Mapping[str, str]) -> P2PTables:
    # The tables with only the rows of some keys.
    return t.replace(**{name: _with(t[name], column, keys) for name, column in columns.items()})


def _reworked(whole: P2PTables, later: P2PTables, keys: DataFrame, columns: Mapping[str, str]) -> P2PTables:
    # All rows of the keys, and of other keys the later rows only.
    return whole.replace(**{name: _with(whole[name], column, keys).unionByName(_without(later[name], column, keys), allowMissingColumns=True)
                            for name, column in columns.items()})


def _changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    a, b = before.select("activity").distinct(), after.select("activity").distinct()
    return a.join(b, "activity", "left_anti").union(b.join(a, "activity", "left_anti"))


def _order_events(earlier: P2PTables, later: P2PTables, whole: P2PTables, diffs: DataFrame, new_diffs: DataFrame,
                  o: BuildOptions) -> tuple[DataFrame, DataFrame]:
    # A label can become frequent, or rare, through changes of other orders.
    changes, new_changes = p2p.frequent_changes(diffs, o.min_count), p2p.frequent_changes(new_diffs, o.min_count)
    labels = written(_changed_labels(changes, new_changes))
    relabelled = [c.join(labels, "activity", "left_semi").select("po_header_id") for c in (changes, new_changes)]
    first_invoiced = p2p.invoiced_orders(later).join(p2p.invoiced_orders(earlier), "po_header_id", "left_anti")
    orders = written(_keys(later["po_headers"], later["po_header_archive"].select("po_header_id"), first_invoiced, *relabelled))

    def events(t: P2PTables, kept: DataFrame, vendors: P2PTables) -> DataFrame:
        rows = [p2p.order_action_rows(t, o.po_only_actions), p2p.order_change_rows(_with(kept, "po_header_id", orders))]
        return p2p.with_vendors(p2p.bag_union(rows), p2p.order_vendors(vendors), False)

    named = _keys(orders, later["po_action_history"].select("object_id"))
    actions = {"po_action_history": "object_id"}
    return (
        events(_scoped(earlier, orders, actions), changes, _scoped(earlier, orders, {"po_headers": "po_header_id"})),
        events(_reworked(whole, later, orders, actions), new_changes, _scoped(whole, named, {"po_headers": "po_header_id"})),
    )


def _invoice_events(earlier: P2PTables, later: P2PTables, whole: P2PTables) -> tuple[DataFrame, DataFrame]:
    invoices = _keys(later["ap_invoices"].select("invoice_id"))
    named = _keys(invoices, *[later[name].select("invoice_id") for name in ("ap_holds", "ap_approvals")])
    tables = dict.fromkeys(("ap_invoices", "ap_holds", "ap_approvals"), "invoice_id")
    before = _scoped(earlier, invoices, tables)
    links = p2p.invoice_orders(_scoped(whole, named, {"ap_invoices": "invoice_id"}))
    return (
        p2p.with_orders(p2p.invoice_rows(before), p2p.invoice_orders(before), False),
        p2p.with_orders(p2p.invoice_rows(_reworked(whole, later, invoices, tables)), links, False),
    )


def _payment_events(earlier: P2PTables, later: P2PTables, whole: P2PTables) -> tuple[DataFrame, DataFrame]:
    linked = _with(p2p.payment_dists(earlier), "invoice_payment_id", _keys(later["ap_invoice_payments"].select("invoice_payment_id")))
    payments = written(_keys(later["ap_payments"].select("payment_history_id"), linked.select("payment_history_id")))
    tables = {"ap_payments": "payment_history_id"}

    def events(t: P2PTables) -> DataFrame:
        named = _keys(p2p.payment_dists(t).select("invoice_payment_id"))
        return p2p.payment_events(_scoped(t, named, {"ap_invoice_payments": "invoice_payment_id"}), False)

    return events(_scoped(earlier, payments, tables)), events(_reworked(whole, later, payments, tables))


def _flat_changes(earlier: P2PTables, later: P2PTables, diffs: DataFrame, new_diffs: DataFrame, o: BuildOptions) -> DataFrame:
    """Flat events whose number changes, and by how many (``copies``); the null gate is not applied."""
    whole = together(earlier, later)
    pairs = [_order_events(earlier, later, whole, diffs, new_diffs, o), _invoice_events(earlier, later, whole), _payment_events(earlier, later, whole)]
    own = [
        p2p.goods_receipt_events(later, False), p2p.invoice_deadline_events(later, o.accept_dmy_dates, False), p2p.payment_reversal_events(later, False),
        # a path is new if one of its two ends is
        p2p.requisition_events(whole.replace(requisitions=later["requisitions"]), False),
        p2p.requisition_events(earlier.replace(po_distributions=later["po_distributions"]), False),
    ]
    columns = ["activity", "ts", *OBJECT_TYPES]
    gone = p2p.bag_union([before.select(*columns) for before, _ in pairs]).withColumn("copies", F.lit(-1))
    come = p2p.bag_union([after.select(*columns) for after in [*(a for _, a in pairs), *own]]).withColumn("copies", F.lit(1))
    return gone.unionByName(come).groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def event_changes(events: DataFrame, changes: DataFrame) -> DataFrame:
    """The events that ``changes`` add to the stored ``events`` or remove from them, with their ids and ``change``."""
    keyed = written(require_values(changes).withColumn("_key", L.content_key(OBJECT_TYPES)))
    # half of the key's digits, in binary form, tell events apart in a quarter of the space
    keyed = keyed.withColumn("_half", F.unhex(F.substring("_key", 1, 32)))
    stored = (
        events.select(F.unhex(F.substring("event_id", 1, 32)).alias("_half")).join(keyed.select("_half"), "_half", "left_semi")
        .groupBy("_half").agg(F.count(F.lit(1)).alias("_n"))
    )
    counted = keyed.join(stored, "_half", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    after = F.col("_n") + F.col("copies")
    added = L.number_copies(counted.where("copies > 0"), F.col("_n") + 1, after).withColumn("change", F.lit("added"))
    removed = L.number_copies(counted.where("copies < 0"), after + 1, F.col("_n")).withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("event_id", "activity", "ts", *OBJECT_TYPES, "change")


def refresh_log(earlier: P2PTables, later: P2PTables, dest: str, extract: str, options: BuildOptions | None = None) -> str:
    """Add the rows of a ``later`` extract to the log under ``dest``, which holds the ``earlier`` rows.

    Returns the committed run folder of the refreshed log, equal to one built from
    all rows. Its table ``event_changes`` holds the events that were added and
    removed. The run remembers the name ``extract``: the log already holding it
    is left as it is and its current run returned, so a refresh may be repeated.
    ``options`` must be those the log was built with.
    """
    o = options or BuildOptions()
    spark = earlier.spark
    stored = latest_run(spark, dest)
    known = applied_extracts(spark, stored)
    if extract in known:
        return stored

    def old(name: str) -> DataFrame:
        return spark.read.parquet(f"{stored}/{name}")

    run = new_run(dest)
    tables: list[str] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        write_table(df, run, name)
        tables.append(name)
        return spark.read.parquet(f"{run}/{name}")

    revised = _keys(later["po_header_archive"].select("po_header_id"))
    archive = together(earlier, later)["po_header_archive"]
    recent = written(p2p.header_revision_diffs(earlier.replace(po_header_archive=_with(archive, "po_header_id", revised))))
    diffs = keep(_without(old("header_diffs"), "po_header_id", revised).unionByName(recent), "header_diffs")

    flat = written(_flat_changes(earlier, later, old("header_diffs"), diffs, o))
    counts = old("activity_counts_before_gate").unionByName(flat.where("activity is not null").select("activity", F.col("copies").alias("events")))
    keep(counts.groupBy("activity").agg(F.sum("events").alias("events")).where("events > 0"), "activity_counts_before_gate")

    changes = keep(event_changes(old("events_full"), flat), "event_changes")
    removed, added = changes.where("change = 'removed'"), changes.where("change = 'added'")
    gone = removed.select("event_id")
    events = keep(L.without_events(old("events_full"), gone).unionByName(added.drop("change")), "events_full")
    keep(activity_counts(events), "activity_counts")
    keep(L.log_events(events), "events")
    if o.qualify_lifecycle:
        relations = keep(L.qualify_lifecycle(events), "relations")
    else:
        relations = keep(L.without_events(old("relations"), gone).unionByName(L.log_relations(added.drop("change"))), "relations")
    lost = L.log_objects(removed).select("object_id").join(relations.select("object_id"), "object_id", "left_anti")
    objects = old("objects").join(lost, "object_id", "left_anti")
    keep(objects.unionByName(L.log_objects(added).join(objects.select("object_id"), "object_id", "left_anti")), "objects")
    ids = revised.select(object_ref(PREFIX["order_objs"], "key").alias("key"))
    keep(_without(old("object_changes"), "object_id", ids).unionByName(p2p.order_attribute_changes(earlier, recent)), "object_changes")
    if o.object_interactions:
        keep(L.object_interactions(events), "o2o")
    keep(spark.createDataFrame([(name,) for name in [*known, extract]], "extract string").coalesce(1), "extracts")
    commit_run(spark, run, tables, count_rows=("events", "objects", "relations", "object_changes"))
    return run


def applied_extracts(spark: SparkSession, run: str) -> list[str]:
    """Names of the extracts that were added to a log since it was built, in order."""
    if "extracts" not in run_tables(spark, run):
        return []
    return [r[0] for r in spark.read.parquet(f"{run}/extracts").collect()]
