"""Order changes kept up to date while archived revisions arrive, in any order and however late.

Every micro-batch works the orders it touches out anew, from all their revisions
so far, and writes their changes and change events next to its revisions. A
reader takes each order from the newest batch that has it, so a late revision
corrects or removes what was written before. A label becomes an event when
it has been seen often enough; orders whose labels cross that line are written again too.

Each attempt at a batch writes to a folder of its own and counts only once
committed, so a stop and replay loses and doubles nothing. After
:data:`BATCHES_KEPT` batches one is written that holds all orders, and those
before it are no longer read.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ocelot.operators.changes import CHANGE_TYPE, change_labels
from ocelot.operators.events import gate
from ocelot.operators.links import attach_objects
from ocelot.plans import p2p
from ocelot.schemas import PO_HEADER_ARCHIVE, flat_event_schema
from ocelot.session import written
from ocelot.sinks.runs import MANIFEST, commit_run, write_table
from ocelot.sources.tables import P2PTables

BATCHES_KEPT = 50
# Revisions are stored in this many folders by order, so that a small batch reads only some of them.
BUCKETS = 64

KEY = "po_header_id"
_KEY_FIELD = T.StructField(KEY, T.LongType())
SCHEMAS = {
    "revisions": T.StructType([*PO_HEADER_ARCHIVE, T.StructField("bucket", T.IntegerType())]),
    "changes": T.StructType([_KEY_FIELD, T.StructField("revision_num", T.LongType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("changes", CHANGE_TYPE)]),
    "events": T.StructType([_KEY_FIELD, *flat_event_schema()]),
    "labels": T.StructType([T.StructField("activity", T.StringType()), T.StructField("seen", T.LongType())]),
    "orders": T.StructType([_KEY_FIELD]),
}


class Batches(NamedTuple):
    """The committed batches that count: their number and path below each table's folder, oldest first."""

    spark: SparkSession
    sink: str
    paths: list[tuple[int, str]]

    def table(self, name: str) -> DataFrame:
        """All rows of a table, with their ``batch_id``."""
        schema = T.StructType([*SCHEMAS[name], T.StructField("batch_id", T.IntegerType())])
        if not self.paths:
            return self.spark.createDataFrame([], schema)
        tables = [f"{self.sink}/{name}/{path}" for _, path in self.paths]
        return self.spark.read.option("basePath", f"{self.sink}/{name}").schema(schema).parquet(*tables).drop("whole", "attempt")

    def newest(self, name: str) -> DataFrame:
        """A table's rows, each order's from the last batch that has it."""
        last = self.table("orders").groupBy(KEY).agg(F.max("batch_id").alias("batch_id"))
        return self.table(name).join(last, [KEY, "batch_id"], "left_semi").drop("batch_id")


def committed_batches(spark: SparkSession, sink: str) -> Batches:
    """The committed batches of ``sink``, from the last one on that holds all orders."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{sink}/committed/batch_id=*/whole=*/attempt=*/{MANIFEST}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = ["/".join(status.getPath().toString().split("/")[-5:-2]) for status in found or []]
    numbered = sorted((int(path.split("/")[0].removeprefix("batch_id=")), path) for path in paths)
    start = max((n for n, path in numbered if "/whole=true/" in path), default=-1)
    return Batches(spark, sink, [(n, path) for n, path in numbered if n >= start])


def _counts(labelled: DataFrame, sign: int) -> DataFrame:
    return labelled.groupBy("activity").agg((F.count(F.lit(1)) * sign).alias("seen"))


def write_changes(revisions: DataFrame, batch_id: int, headers: DataFrame, sink: str, min_count: int = 2) -> None:
    """Add a batch of archived revisions to ``sink``, unless it holds that batch already."""
    spark = revisions.sparkSession
    past = committed_batches(spark, sink)
    if batch_id in (n for n, _ in past.paths):
        return
    whole = len(past.paths) >= BATCHES_KEPT
    path = f"batch_id={batch_id}/whole={str(whole).lower()}/attempt={uuid.uuid4().hex}"

    def keep(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(write_table(df, f"{sink}/{name}", path, partition_by))

    arrived = written(revisions.withColumn("bucket", F.pmod(F.hash(KEY), F.lit(BUCKETS))))
    touched = arrived.select(KEY).distinct()
    buckets = [r[0] for r in arrived.select("bucket").distinct().collect()]
    stored = past.table("revisions").drop("batch_id")
    archive = stored.where(F.col("bucket").isin(buckets)).join(touched, KEY, "left_semi").unionByName(arrived).drop("bucket")
    fresh = written(p2p.header_revision_diffs(P2PTables(spark, {"po_header_archive": archive})))

    # How often each label was seen before this batch, and with it.
    old = past.newest("changes")
    dated = F.col("ts").isNotNull()
    gone = _counts(change_labels(old.join(touched, KEY, "left_semi").where(dated)), -1)
    delta = gone.unionByName(_counts(change_labels(fresh.where(dated)), 1)).groupBy("activity").agg(F.sum("seen").alias("delta"))
    before = past.table("labels").groupBy("activity").agg(F.sum("seen").alias("before"))
    labels = written(before.join(delta, "activity", "full").na.fill(0).withColumn("after", F.col("before") + F.col("delta")))
    crossed = labels.where((F.col("before") >= min_count) != (F.col("after") >= min_count))

    others = old.join(touched, KEY, "left_anti")
    if not whole:
        relabelled = change_labels(others.where(dated)).join(crossed, "activity", "left_semi").select(KEY).distinct()
        others = others.join(relabelled, KEY, "left_semi")
    changes = keep(fresh.unionByName(others), "changes")
    frequent = change_labels(changes.where(dated)).join(labels.where(F.col("after") >= min_count), "activity", "left_semi")
    vendors = p2p.order_vendors(P2PTables(spark, {"po_headers": headers}))
    keep(attach_objects(gate(p2p.order_change_rows(frequent)), vendors, KEY, "vendor_objs", drop_key=False), "events")
    keep(labels.select("activity", F.col("after" if whole else "delta").alias("seen")), "labels")
    keep(touched.unionByName(changes.select(KEY)).distinct(), "orders")
    keep(stored.unionByName(arrived) if whole else arrived, "revisions", "bucket")
    commit_run(spark, f"{sink}/committed/{path}", list(SCHEMAS), count_rows=False)


def start_order_change_stream(archive: DataFrame, headers: DataFrame, sink: str, checkpoint: str, min_count: int = 2,
                              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the changes of a stream of archived header revisions in ``sink``; ``headers`` are the static order headers."""
    sink = sink.rstrip("/")
    writer = archive.writeStream.foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, headers, sink, min_count))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")).start()


def read_order_changes(spark: SparkSession, sink: str) -> DataFrame:
    """The changes of each order revision as of the last committed batch."""
    return committed_batches(spark, sink.rstrip("/")).newest("changes")


def read_change_events(spark: SparkSession, sink: str) -> DataFrame:
    """The order change events as of the last committed batch."""
    return committed_batches(spark, sink.rstrip("/")).newest("events").drop(KEY)
