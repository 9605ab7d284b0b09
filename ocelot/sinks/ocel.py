"""Writing a log in the OCEL 2.0 relational layout, as OCEL 2.0 records, and as the OCEL 1.0 view.

All three write distributed datasets (one folder per table, many part
files) rather than one local file. Per-activity and per-object-type tables
are partitions of one dataset, keyed by a short, file-safe type map name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ocelot.functions.columns import pack_objects
from ocelot.operators.changes import attribute_changes_wide
from ocelot.plans.log import OcelLog, all_ids, object_types_of, packed_id, typed_refs, unpacked_id
from ocelot.session import TEXT_STORED_AS
from ocelot.sinks.runs import write_table

# Longest readable prefix kept in a type map name before its hash suffix.
TYPE_MAP_PREFIX = 40

# Share of all events from which an activity counts as common; at most a hundred activities have it.
COMMON_SHARE = 0.01


def type_map_name(name: Column) -> Column:
    """A short, file-safe, unique table name for an activity or object type.

    Lower-case letters, digits and underscores from the name (at most
    :data:`TYPE_MAP_PREFIX` of them), then ``_`` and 16 hex digits of the
    name's SHA-256, so names over 255 characters and names that sanitize
    alike still map to distinct short names.
    """
    clean = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_")
    clean = F.substring(F.regexp_replace(clean, "^_+|_+$", ""), 1, TYPE_MAP_PREFIX)
    return F.concat(clean, F.lit("_"), F.substring(F.sha2(name, 256), 1, 16))


def _type_map(types: DataFrame) -> DataFrame:
    return types.select(F.col("ocel_type"), type_map_name(F.col("ocel_type")).alias("ocel_type_map"))


def write_ocel2_tables(log: OcelLog, run_dir: str) -> list[str]:
    """Write the OCEL 2.0 relational tables of ``log`` into ``run_dir``; returns the table names.

    Tables: ``event``, ``object``, ``event_object``, ``object_object``,
    ``event_map_type``, ``object_map_type``, ``event_by_type`` (one partition
    per activity: ocel_id, ocel_time) and ``object_by_type`` (one partition
    per object type: ocel_id, ocel_time, ocel_changed_field and one column
    per changed field). Objects named only by object changes are added to
    ``object`` so every reference resolves.
    """
    events = log.events
    objects = log.all_objects().persist()
    write_table(events.select(F.col("event_id").alias("ocel_id"), F.col("activity").alias("ocel_type")), run_dir, "event")
    write_table(objects.select(F.col("object_id").alias("ocel_id"), F.col("object_type").alias("ocel_type")), run_dir, "object")
    write_table(
        log.relations.select(
            F.col("event_id").alias("ocel_event_id"), F.col("object_id").alias("ocel_object_id"),
            F.col("qualifier").alias("ocel_qualifier"),
        ),
        run_dir, "event_object",
    )
    write_table(
        log.o2o.select(
            F.col("source_id").alias("ocel_source_id"), F.col("target_id").alias("ocel_target_id"),
            F.col("qualifier").alias("ocel_qualifier"),
        ),
        run_dir, "object_object",
    )
    event_types = _type_map(events.select(F.col("activity").alias("ocel_type")).distinct())
    object_types = _type_map(objects.select(F.col("object_type").alias("ocel_type")).distinct())
    write_table(event_types, run_dir, "event_map_type")
    write_table(object_types, run_dir, "object_map_type")
    write_table(_typed_events(events), run_dir, "event_by_type", partition_by="ocel_type_map", rebalanced=True)
    write_table(_object_rows(log, objects), run_dir, "object_by_type", partition_by="ocel_type_map")
    objects.unpersist()
    return ["event", "object", "event_object", "object_object", "event_map_type", "object_map_type",
            "event_by_type", "object_by_type"]


def _typed_events(events: DataFrame) -> DataFrame:
    # A common activity fills a file of its own wherever events are read, so only the events of rarer ones are brought together.
    counts = events.groupBy("activity").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = [r[0] for r in counts.where(F.col("n") >= total * COMMON_SHARE).select("activity").collect()]
    is_common = F.coalesce(F.col("activity").isin(common), F.lit(False))
    columns = [F.col("ts").alias("ocel_time"), type_map_name(F.col("activity")).alias("ocel_type_map")]
    rare = events.where(~is_common).select(packed_id("event_id").alias("id"), *columns).hint("rebalance", "ocel_type_map")
    return events.where(is_common).select(F.col("event_id").alias("ocel_id"), *columns).unionByName(
        rare.select(unpacked_id("id").alias("ocel_id"), "ocel_time", "ocel_type_map"))


def _object_rows(log: OcelLog, objects: DataFrame) -> DataFrame:
    # The changed fields form a small, bounded set (archive columns), so one
    # distinct pass names the attribute columns of the wide layout.
    changes = log.object_changes
    fields = sorted(r[0] for r in changes.select("field").distinct().collect())
    base = objects.select(
        F.col("object_id").alias("ocel_id"), F.lit(None).cast("timestamp_ntz").alias("ocel_time"),
        F.lit(None).cast("string").alias("ocel_changed_field"), F.col("object_type"),
        *[F.lit(None).cast("string").alias(f) for f in fields],
    )
    changed = (
        attribute_changes_wide(changes, fields)
        .withColumnRenamed("object_id", "ocel_id")
        .withColumnRenamed("ts", "ocel_time")
        .withColumnRenamed("field", "ocel_changed_field")
    )
    rows = base.unionByName(changed)
    return rows.withColumn("ocel_type_map", type_map_name(F.col("object_type"))).drop("object_type")


def event_records(log: OcelLog) -> DataFrame:
    """OCEL 2.0 event records: id, type, time and relationships sorted by objectId."""
    if not log.qualified:
        # Relations of an unqualified log follow from the event's own id lists: no shuffle.
        rels = F.sort_array(
            F.transform(
                typed_refs(log.object_types),
                lambda r: F.struct(r["object_id"].alias("objectId"), F.lit(None).cast("string").alias("qualifier")),
            )
        )
        return log.events_full.select(
            F.col("event_id").alias("id"), F.col("activity").alias("type"), F.col("ts").alias("time"),
            rels.alias("relationships"),
        )
    grouped = log.relations.groupBy("event_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("object_id").alias("objectId"), "qualifier"))).alias("relationships")
    )
    return (
        log.events.join(grouped, "event_id", "left")
        .select(
            F.col("event_id").alias("id"), F.col("activity").alias("type"), F.col("ts").alias("time"),
            F.coalesce("relationships", F.array().cast("array<struct<objectId:string,qualifier:string>>")).alias("relationships"),
        )
    )


def object_records(log: OcelLog) -> DataFrame:
    """OCEL 2.0 object records: id, type and timed attribute changes sorted by time then name."""
    attrs = log.object_changes.groupBy("object_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("ts").alias("time"), F.col("field").alias("name"), F.col("new_value").alias("value")))
        ).alias("_attrs")
    )
    empty = F.array().cast("array<struct<name:string,value:string,time:timestamp_ntz>>")
    reorder = F.transform("_attrs", lambda a: F.struct(a["name"].alias("name"), a["value"].alias("value"), a["time"].alias("time")))
    return (
        log.all_objects()
        .join(attrs, "object_id", "left")
        .select(
            F.col("object_id").alias("id"), F.col("object_type").alias("type"),
            F.coalesce(reorder, empty).alias("attributes"),
        )
    )


# Text record formats keep only milliseconds by default; event times carry microseconds.
RECORD_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TEXT_FORMATS = ("json", "xml", "csv")


def _write_records(df: DataFrame, path: str, fmt: str, row_tag: str) -> None:
    writer = df.write.mode("errorifexists")
    if fmt in _TEXT_FORMATS:
        writer = writer.option("timestampNTZFormat", RECORD_TS_FORMAT).option("compression", TEXT_STORED_AS)
    if fmt == "xml":
        writer = writer.option("rowTag", row_tag)
    writer.format(fmt).save(path)


def read_records(spark, path: str, fmt: str, schema: str, row_tag: str) -> DataFrame:
    """Read records written by :func:`write_ocel2_records` or :func:`write_ocel1` back."""
    reader = spark.read.schema(schema)
    if fmt in _TEXT_FORMATS:
        reader = reader.option("timestampNTZFormat", RECORD_TS_FORMAT)
    if fmt == "xml":
        reader = reader.option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
    return reader.format(fmt).load(path)


EVENT_RECORD_SCHEMA = "id string, type string, time timestamp_ntz, relationships array<struct<objectId:string,qualifier:string>>"
OBJECT_RECORD_SCHEMA = "id string, type string, attributes array<struct<name:string,value:string,time:timestamp_ntz>>"
OCEL1_EVENT_SCHEMA = "event_id string, activity string, ts timestamp_ntz, omap array<string>"


def write_ocel2_records(log: OcelLog, run_dir: str, fmt: str = "json") -> None:
    """Write OCEL 2.0 nested records: ``events`` and ``objects`` in the caller's format.

    ``fmt`` is any Spark file format that holds nested data: json, parquet,
    orc, avro (when available) or xml.
    """
    _write_records(event_records(log), f"{run_dir}/events", fmt, "event")
    _write_records(object_records(log), f"{run_dir}/objects", fmt, "object")


def flat_packed(flat: DataFrame) -> DataFrame:
    """The flat log with each id list packed as ``'A AND B'`` text (null when empty)."""
    types = object_types_of(flat)
    return flat.select("activity", "ts", *[pack_objects(t).alias(t) for t in types])


def write_ocel1(log: OcelLog, run_dir: str, fmt: str = "json") -> None:
    """Write the OCEL 1.0 view: events with ``omap``, the objects, and the packed flat table as CSV.

    Qualifiers, object changes and object-to-object edges are not part of it.
    """
    events = log.events_full.select("event_id", "activity", "ts", all_ids(log.object_types).alias("omap"))
    _write_records(events, f"{run_dir}/events", fmt, "event")
    _write_records(log.objects, f"{run_dir}/objects", fmt, "object")
    (
        flat_packed(log.events_full)
        .write.mode("errorifexists")
        .option("header", True)
        .option("compression", TEXT_STORED_AS)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(f"{run_dir}/flat_csv")
    )
