"""Event extractors run continuously over arriving source rows.

Each event depends only on its own source row and on static lookup tables,
so results do not depend on batch boundaries, arrival order or lateness:
no watermark is needed and none drops a row.

* Goods receipts are a per-row projection; approvals add a stream-static
  join to the invoice-order links. Both append to a Parquet file sink, whose
  commit log gives exactly-once output across stops and restarts.
* Payments must regroup each payment's distribution elements after the
  join to invoice payments, so each micro-batch runs the batch extractor in
  ``foreachBatch``. Each attempt at a batch writes to a folder of its own. A
  batch that has a committed attempt is skipped when replayed, and readers
  take committed attempts only, which makes the output exactly-once as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ocelot.operators.events import gate
from ocelot.operators.links import attach_objects
from ocelot.plans import p2p
from ocelot.schemas import SOURCE_SCHEMAS, flat_event_schema
from ocelot.sources.tables import P2PTables, table_path


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source table's Parquet files as a stream with the table's declared schema.

    ``folder`` holds the arriving files; ``file_glob`` picks the table's files
    when the folder holds other tables as well.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Stream a source table of ``base``, whether it is one file or a folder of part files."""
    path = table_path(base, table)
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    if found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory():
        return read_stream(spark, path, table)
    return read_stream(spark, base, table, path.rsplit("/", 1)[-1])


def goods_receipt_stream(rcv: DataFrame) -> DataFrame:
    """Goods-receipt events of a stream of receiving rows."""
    return p2p.goods_receipt_events(P2PTables(rcv.sparkSession, {"rcv_transactions": rcv}))


def approval_stream(approvals: DataFrame, static: P2PTables, links: DataFrame | None = None) -> DataFrame:
    """Approval events of a stream of approval rows, linked to orders through static invoices.

    ``links`` is the invoice-order link table of the static invoices; pass it
    persisted so micro-batches do not rebuild it (see :func:`invoice_links`).
    """
    links = p2p.invoice_orders(static) if links is None else links
    rows = p2p.approval_rows(approvals)
    return attach_objects(gate(rows), links, "invoice_id", "order_objs")


def invoice_links(static: P2PTables) -> DataFrame:
    """The invoice-order links of the static invoices, persisted for a stream's lifetime.

    Release them with ``unpersist()`` once the stream has stopped.
    """
    return p2p.invoice_orders(static).persist()


def start_file_sink(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append a stream of events to a Parquet table with exactly-once commits."""
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start(sink)


def _committed(spark: SparkSession, batches: str) -> list[str]:
    """The attempts whose write was committed, below the batch folders that the pattern names."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{batches}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().toString() for status in found or []]


def start_payment_stream(payments: DataFrame, static: P2PTables, sink: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         invoice_payments: DataFrame | None = None) -> StreamingQuery:
    """Append payment events of a stream of payment history rows to ``sink``.

    Each micro-batch is a static frame: the batch extractor links it to the
    static invoice payments and writes ``<sink>/batch_id=<n>/attempt=<id>``.
    What a stopped attempt leaves behind is never read; a replayed batch
    writes anew unless one of its attempts was committed. ``invoice_payments`` may be a
    persisted copy of the static invoice payments, owned by the caller.
    """
    spark = payments.sparkSession
    invoice_payments = static["ap_invoice_payments"] if invoice_payments is None else invoice_payments

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink.rstrip('/')}/batch_id={batch_id}"
        if _committed(spark, folder):
            return
        folder = f"{folder}/attempt={uuid.uuid4().hex}"
        batch = batch.persist()  # read twice: for the events and for their invoice links
        t = P2PTables(spark, {"ap_payments": batch, "ap_invoice_payments": invoice_payments})
        p2p.payment_events(t).write.parquet(folder)
        batch.unpersist()

    writer = payments.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_payment_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Payment events written by :func:`start_payment_stream`, without the batch column."""
    attempts = _committed(spark, f"{sink.rstrip('/')}/batch_id=*")
    if not attempts:
        return spark.createDataFrame([], flat_event_schema())
    return spark.read.schema(flat_event_schema()).parquet(*attempts)
