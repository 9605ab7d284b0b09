"""Documents gathered from shared parent and child tables: every child row is in exactly one place. All rows are made up."""

from pyspark.sql import functions as F

from ocelot.schemas import EXTRA_SCHEMAS
from ocelot.sinks.runs import latest_run
from ocelot.sources.ledger import documents_of, stage_ledger
from ocelot.sources.tables import P2PTables


def rows(spark, name, *values):
    schema = EXTRA_SCHEMAS[name]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def test_each_child_row_is_in_one_place(spark, scratch):
    def line(document_id, line_type, line_number, **more):
        return {"document_id": document_id, "line_type": line_type, "line_number": line_number} | more

    t = P2PTables(spark, {
        "src_documents": rows(spark, "src_documents", *[{"document_id": k, "document_type": kind} for k, kind in enumerate(["INVOICE", "INVOICE", "REQUISITION", "PAYMENT"])]),
        "src_document_lines": rows(
            spark, "src_document_lines",
            line(0, "INVOICE LINE", 2), line(0, "INVOICE LINE", 1, po_header_id=7), line(0, "INVOICE LINE", 1, po_header_id=7), line(0, "SCHEDULE", 1, due_date=" "),
            line(2, "REQUISITION LINE", 1, requisition_line_id=5), line(3, "PAYMENT DISTRIBUTION", 1, invoice_payment_id=9), line(3, "PAYMENT DISTRIBUTION", 2, invoice_payment_id=8),
            line(3, "PAYMENT DISTRIBUTION", 3),
            # without a parent: another kind of document, an unknown one, none, and a type that no document has
            line(3, "INVOICE LINE", 1), line(99, "REQUISITION LINE", 1, requisition_line_id=6), line(None, "SCHEDULE", 1), line(0, "NOTE", 1)),
        "src_req_distributions": rows(spark, "src_req_distributions", *[{"distribution_id": k, "requisition_line_id": at} for k, at in [(3, 5), (1, 5), (2, 6), (4, None), (5, 77)]]),
    })
    run = stage_ledger(t, scratch)
    assert run == latest_run(spark, scratch)
    got = {r.id: r for r in documents_of(spark, run).collect()}
    assert [tuple(x) for x in got[0].invoice_lines] == [(1, 7), (1, 7), (2, None)] and [tuple(x) for x in got[0].schedules] == [(1, " ", None, None, None)]
    assert got[1].invoice_lines == [] and got[1].schedules == [] and got[1].requisition_lines is None and got[1].invoice_payment_ids is None
    assert [tuple(x) for x in got[2].requisition_lines] == [(5, [1, 3])] and got[2].invoice_lines is None
    assert got[3].invoice_payment_ids == [8, 9]
    lost = spark.read.parquet(f"{run}/lines_without_document")
    assert {tuple(r) for r in lost.select("document_id", "line_type").collect()} == {(3, "INVOICE LINE"), (99, "REQUISITION LINE"), (None, "SCHEDULE"), (0, "NOTE")}
    unplaced = spark.read.parquet(f"{run}/distributions_without_line")
    assert sorted(r[0] for r in unplaced.select(F.col("distribution_id")).collect()) == [2, 4, 5]
