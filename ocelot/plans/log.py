"""The object-centric event log built from a flat event frame.

A flat event is ``activity``, ``ts`` and one id list per object type. The
log gives each flat event a content-derived id and derives from it the
event table, the object table, the event-to-object relations and, as
opt-ins, lifecycle qualifiers and object-to-object edges.

Event ids are ``sha256(activity, ts, sorted ids joined by newlines) + '-' + n``
where ``n`` numbers identical events. They do not depend on row order or
partitioning, and nothing is numbered by a global window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ocelot.functions.columns import empty_ids, ts_text
from ocelot.operators.events import order_events
from ocelot.schemas import OBJECT_TYPES
from ocelot.session import written_keys

# Identical events are numbered in slices of this many, so a group of
# identical events that holds much of the log is spread over many tasks.
NUMBERING_SLICE = 1 << 20

# How many numbers tell events apart before their whole content is compared; they fit 5 bytes.
CONTENT_NUMBERS = 1 << 40

INTERACTION_QUALIFIER = "object_interaction_graph"

# Ids in one block of an event's objects; the pairs of two blocks are one unit of work.
INTERACTION_BLOCK = 64


def object_types_of(flat: DataFrame) -> tuple[str, ...]:
    """The object-list columns of a flat frame, in column order."""
    return tuple(c for c in flat.columns if c.endswith("_objs"))


def _tagger(type_name: str, qualifier: str | None = None):
    # One-argument lambda: a second argument would be bound to the element index.
    more = [] if qualifier is None else [F.lit(qualifier).alias("qualifier")]
    return lambda x: F.struct(x.alias("object_id"), F.lit(type_name).alias("object_type"), *more)


def typed_refs(object_types: tuple[str, ...]) -> Column:
    """All ids of an event as ``(object_id, object_type)`` structs, type names upper-cased."""
    parts = [F.transform(F.col(t), _tagger(t.upper())) for t in object_types]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def all_ids(object_types: tuple[str, ...]) -> Column:
    """Every id of an event over all its lists, sorted as text."""
    return F.sort_array(F.concat(*[F.col(t) for t in object_types]))


def content_key(object_types: tuple[str, ...]) -> Column:
    """SHA-256 (hex) of activity, time and the sorted ids, joined by newlines."""
    text = F.concat_ws("\n", F.col("activity"), ts_text("ts"), all_ids(object_types))
    return F.sha2(text, 256)


def with_event_ids(flat: DataFrame) -> DataFrame:
    """Give every flat event a unique content-derived ``event_id``.

    Few events have identical copies. They are found by a short number made from
    each event's content, so only these numbers are shuffled, and the events stay
    where they are read. Only events whose number occurs twice are grouped by their whole content
    (with a partial aggregation, so a huge run of repeats collapses before the shuffle) and expanded
    again, each copy numbered 1..k. ``flat`` is read three times, so it should be a written table.
    Columns: event_id, activity, ts and the lists.
    """
    types = object_types_of(flat)
    content = ["activity", "ts", *types]
    marked = flat.select(*content, F.pmod(F.xxhash64(*content), F.lit(CONTENT_NUMBERS)).alias("_mark"))
    repeated = written_keys(marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark"))
    single = marked.join(repeated, "_mark", "left_anti").withColumn("event_id", F.concat(content_key(types), F.lit("-1")))
    grouped = marked.join(repeated, "_mark", "left_semi").groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    copies = number_copies(grouped.withColumn("_key", content_key(types)), F.lit(1), F.col("_n"))
    return single.select("event_id", *content).unionByName(copies.select("event_id", *content))


def number_copies(grouped: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row for each copy ``first`` to ``last`` of an event, with its ``event_id`` from the content key ``_key``.

    An event with more than :data:`NUMBERING_SLICE` copies is expanded in slices
    spread over tasks; all others are expanded where they are.
    """
    many = last - first >= NUMBERING_SLICE
    few = grouped.where(~many).withColumn("_i", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    starts = F.sequence(first.cast("long"), last.cast("long"), F.lit(NUMBERING_SLICE).cast("long"))
    sliced = grouped.where(many).withColumn("_start", F.explode(starts)).repartition("_key", "_start")
    end = F.least(last, F.col("_start") + NUMBERING_SLICE - 1)
    numbered = few.unionByName(sliced.withColumn("_i", F.explode(F.sequence("_start", end.cast("long")))).drop("_start"))
    return numbered.withColumn("event_id", F.concat(F.col("_key"), F.lit("-"), F.col("_i").cast("string"))).drop("_i")


def without_events(df: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``event_id`` is not one of the ``gone``.

    Only rows whose id begins like one of those are compared by the whole id, so the others need no shuffle.
    """
    start = F.substring("event_id", 1, 8).alias("_start")
    starts = written_keys(gone.select(start).distinct())
    begun = df.withColumn("_start", start)
    touched = begun.join(starts, "_start", "left_semi").join(gone, "event_id", "left_anti")
    return begun.join(starts, "_start", "left_anti").unionByName(touched).select(*df.columns)


def log_events(events: DataFrame) -> DataFrame:
    """The event table: event_id, activity, ts."""
    return events.select("event_id", "activity", "ts")


def log_relations(events: DataFrame, qualifier: Column | None = None) -> DataFrame:
    """Event-to-object relations: one row per event and object id, qualifier null."""
    types = object_types_of(events)
    q = qualifier if qualifier is not None else F.lit(None).cast("string")
    return events.select("event_id", F.inline(typed_refs(types))).select(
        "event_id", "object_id", "object_type", q.alias("qualifier")
    )


def log_objects(events: DataFrame) -> DataFrame:
    """The distinct objects some event refers to, with their types."""
    types = object_types_of(events)
    return events.select(F.inline(typed_refs(types))).distinct()


def _event_rank(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "ts").alias("ts"), F.col(prefix + "activity").alias("activity"),
                    F.col(prefix + "event_id").alias("event_id"))


def relations_with_time(events: DataFrame) -> DataFrame:
    """Relations carrying their event's ts and activity (for per-object orderings)."""
    types = object_types_of(events)
    return events.select("event_id", "activity", "ts", F.inline(typed_refs(types)))


def packed_id(event_id: str) -> Column:
    """An event id with its 64 hex digits as 32 bytes, which halves what a shuffle moves; sorts as the text does."""
    text = F.col(event_id)
    keyed = text.rlike("^[0-9a-f]{64}-")
    return F.struct(F.when(keyed, F.unhex(F.substring(text, 1, 64))).alias("digest"),
                    F.when(keyed, F.substr(text, F.lit(65))).otherwise(text).alias("rest"))


def unpacked_id(packed: str) -> Column:
    """The text of an id from :func:`packed_id`."""
    return F.concat(F.coalesce(F.lower(F.hex(F.col(packed)["digest"])), F.lit("")), F.col(packed)["rest"])


def _short_id(packed: str) -> Column:
    # 8 bytes of the digest and the copy's number: enough to tell the events of one object, time and activity apart, in the same order
    return F.struct(F.substring(F.col(packed)["digest"], 1, 8).alias("digest"), F.col(packed)["rest"].alias("rest"))


def qualify_lifecycle(events: DataFrame) -> DataFrame:
    """Qualify each relation as the object's ``creation``, ``termination`` or ``other`` event.

    Events of an object are ordered by (ts, activity, event_id); the first is
    the creation, the last the termination, and a lone event is a creation.
    The first and last event per object come from a partial aggregation
    (min/max of a struct), not a window, so a hot object is no straggler. They
    are joined back as two id lists per event, before its relations are spread out.
    """
    types = object_types_of(events)
    packed = events.select(packed_id("event_id").alias("event_id"), "activity", "ts", *types)
    bounds = relations_with_time(packed.withColumn("event_id", _short_id("event_id"))).groupBy("object_id").agg(
        F.min(_event_rank()).alias("_first"), F.max(_event_rank()).alias("_last")
    )
    ends = F.array(
        F.struct(F.col("_first.event_id").alias("event_id"), F.lit(True).alias("first")),
        F.struct(F.when(F.col("_first") != F.col("_last"), F.col("_last.event_id")).alias("event_id"), F.lit(False).alias("first")),
    )
    marks = bounds.select("object_id", F.inline(ends)).where(F.col("event_id").isNotNull()).groupBy(F.col("event_id").alias("_marked")).agg(
        F.collect_list(F.when(F.col("first"), F.col("object_id"))).alias("_created"),
        F.collect_list(F.when(~F.col("first"), F.col("object_id"))).alias("_ended"),
    )
    marked = packed.drop("activity", "ts").join(marks, _short_id("event_id") == F.col("_marked"), "left")
    created, ended = (F.coalesce(c, empty_ids()) for c in ("_created", "_ended"))
    parts = []
    for t in types:
        rest = F.array_except(F.col(t), F.concat(created, ended))
        for ids, mark in ((F.array_intersect(F.col(t), created), "creation"), (F.array_intersect(F.col(t), ended), "termination"), (rest, "other")):
            parts.append(F.transform(ids, _tagger(t.upper(), mark)))
    return marked.select(unpacked_id("event_id").alias("event_id"), F.inline(F.concat(*parts)))


def object_interactions(events: DataFrame) -> DataFrame:
    """Edges between distinct objects that share at least one event, each pair once.

    ``source_id`` is the smaller id as text. Pairs come from each distinct
    pooled id set (so repeated events and events with one object cost
    nothing). A set of more than one block is cut into blocks, and every two
    blocks are redistributed as one row before their pairs are generated, so an
    event with a huge number of objects spreads its pairs over many tasks. The
    pairs are then made distinct with a partial aggregation.
    """
    types = object_types_of(events)
    pooled = events.select(all_ids(types).alias("ids")).where(F.size("ids") >= 2)
    small = pooled.where(F.size("ids") <= INTERACTION_BLOCK).distinct().select(F.col("ids").alias("sources"), F.col("ids").alias("targets"))
    sets = pooled.where(F.size("ids") > INTERACTION_BLOCK).distinct()
    last = F.floor((F.size("ids") - 1) / INTERACTION_BLOCK).cast("int")
    numbered = sets.select("ids", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    numbered = numbered.select("ids", "i", F.explode(F.sequence("i", "last")).alias("j"))
    blocks = numbered.select(*[
        F.slice("ids", F.col(k) * INTERACTION_BLOCK + 1, F.lit(INTERACTION_BLOCK)).alias(side)
        for k, side in (("i", "sources"), ("j", "targets"))
    ]).repartition("sources", "targets")
    pairs = (
        small.unionByName(blocks).select(F.explode("sources").alias("source_id"), "targets")
        .select("source_id", F.explode("targets").alias("target_id"))
        .where(F.col("source_id") < F.col("target_id"))
    )
    return pairs.distinct().withColumn("qualifier", F.lit(INTERACTION_QUALIFIER))


def object_lifecycle_spans(events: DataFrame) -> DataFrame:
    """Per object: number of events referring to it, first and last event time."""
    rel = events.select("ts", F.inline(typed_refs(object_types_of(events))))
    return rel.groupBy("object_id", "object_type").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def activity_object_type_counts(flat: DataFrame) -> DataFrame:
    """Per activity and object type: events involving the type and distinct objects involved."""
    types = object_types_of(flat)
    per_type = flat.select(
        "activity",
        F.explode(
            F.array(*[F.struct(F.lit(t.upper()).alias("object_type"), F.col(t).alias("ids")) for t in types])
        ).alias("e"),
    ).where(F.size("e.ids") > 0)
    events = per_type.groupBy("activity", F.col("e.object_type").alias("object_type")).agg(
        F.count(F.lit(1)).alias("events")
    )
    objects = (
        per_type.select("activity", F.col("e.object_type").alias("object_type"), F.explode("e.ids").alias("id"))
        .distinct()
        .groupBy("activity", "object_type")
        .agg(F.count(F.lit(1)).alias("objects"))
    )
    return events.join(objects, ["activity", "object_type"], "inner")


def approx_distinct_objects_per_activity(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per activity, an estimate (HyperLogLog++) of the distinct object ids its events involve."""
    types = object_types_of(flat)
    ids = flat.select("activity", F.explode_outer(all_ids(types)).alias("id"))
    return ids.groupBy("activity").agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_objects"))


def ordered_positions(events: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Events in total export order with their 1-based position.

    The sort is a distributed range sort. Positions are the rank within a
    sorted partition plus the row count of the partitions before it; only
    the per-partition counts (one number per partition) reach the driver.
    The sorted frame is checkpointed (reliably, in the checkpoint folder)
    first so both passes see the same partitions; it is persisted while the
    checkpoint is written so the sort runs once.
    """
    ordered = order_events(log_events(events))
    if checkpoint:
        cached = ordered.persist()
        ordered = cached.checkpoint(eager=True)
        cached.unpersist()
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = dict(tagged.groupBy("_part").count().collect())
    offsets, run = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(run)
        run += counts.get(p, 0)
    if not offsets:
        return tagged.select("event_id", "activity", "ts", F.lit(None).cast("bigint").alias("position"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    in_part = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.select("event_id", "activity", "ts", (offset + in_part + 1).alias("position"))


@dataclass(frozen=True)
class OcelLog:
    """An object-centric event log as lazy frames.

    ``events_full`` holds each event with its id lists; the other frames
    derive from it. ``o2o`` is empty unless interactions are computed.
    """

    events_full: DataFrame
    object_changes: DataFrame
    qualified: bool = False
    with_interactions: bool = False
    objects_table: DataFrame | None = None
    relations_table: DataFrame | None = None
    o2o_table: DataFrame | None = None

    @property
    def object_types(self) -> tuple[str, ...]:
        return object_types_of(self.events_full)

    @property
    def events(self) -> DataFrame:
        return log_events(self.events_full)

    @property
    def objects(self) -> DataFrame:
        # A written object table (from a log build) saves recomputing the distinct objects.
        return self.objects_table if self.objects_table is not None else log_objects(self.events_full)

    @property
    def relations(self) -> DataFrame:
        if self.relations_table is not None:
            return self.relations_table
        if self.qualified:
            return qualify_lifecycle(self.events_full)
        return log_relations(self.events_full)

    @property
    def o2o(self) -> DataFrame:
        if self.o2o_table is not None:
            return self.o2o_table
        if self.with_interactions:
            return object_interactions(self.events_full)
        spark = self.events_full.sparkSession
        return spark.createDataFrame([], "source_id string, target_id string, qualifier string")

    def orphan_changes(self) -> DataFrame:
        """Object changes whose object has no event in the log."""
        return self.object_changes.join(self.objects.select("object_id"), "object_id", "left_anti")

    def all_objects(self) -> DataFrame:
        """Objects of events plus the objects named only by object changes, so references resolve."""
        extra = (
            self.orphan_changes().select("object_id", "object_type").distinct()
        )
        return self.objects.unionByName(extra)

    def with_options(self, qualified: bool | None = None, with_interactions: bool | None = None) -> "OcelLog":
        # other options need other relations and edges than those written
        return replace(
            self,
            relations_table=self.relations_table if qualified is None else None,
            o2o_table=self.o2o_table if with_interactions is None else None,
            qualified=self.qualified if qualified is None else qualified,
            with_interactions=self.with_interactions if with_interactions is None else with_interactions,
        )


def build_log(flat: DataFrame, object_changes: DataFrame, qualified: bool = False,
              with_interactions: bool = False) -> OcelLog:
    """Assemble a log from flat events (after the null gate) and an object-change history."""
    for t in OBJECT_TYPES:
        if t not in flat.columns:
            raise ValueError(f"flat events lack the {t} list")
    return OcelLog(with_event_ids(flat), object_changes, qualified, with_interactions)
