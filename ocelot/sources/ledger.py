"""Staging a unit whose invoices, requisitions and payments still lie in shared parent and child tables.

``documents`` holds all three kinds, ``lines`` their child rows of every type and
``distributions`` those of requisition lines. All child rows of a document
are gathered in one pass, whatever their types. Each child row ends up in exactly
one place: in its parent's list, or in a side table if its parent is missing or
of another kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ocelot.schemas import SOURCE_SCHEMAS
from ocelot.session import written
from ocelot.sinks.runs import commit_run, new_run, write_table
from ocelot.sources.tables import P2PTables

# Kind of document that each type of child row belongs to.
PARENT_TYPE = {"INVOICE LINE": "INVOICE", "SCHEDULE": "INVOICE", "REQUISITION LINE": "REQUISITION", "PAYMENT DISTRIBUTION": "PAYMENT"}

# Staged table of each kind of document.
TABLE_OF = {"INVOICE": "ap_invoices", "REQUISITION": "requisitions", "PAYMENT": "ap_payments"}

LINES_WITHOUT_PARENT, DISTRIBUTIONS_WITHOUT_PARENT = "lines_without_document", "distributions_without_line"


def _tagged(children: DataFrame, parents: DataFrame, keys: list[str]) -> DataFrame:
    # Child rows with _known true where some parent has their keys. Rows with a null key match
    # none, so they stay out of the join, where they would all meet in one task.
    named = F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda x: x)
    known = parents.select(*keys).distinct().withColumn("_known", F.lit(True))
    found = children.where(named).join(known, keys, "left")
    return written(found.unionByName(children.where(~named), allowMissingColumns=True))


def _element(element: T.StructType, **values: Column) -> Column:
    return F.struct(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in element.fields])


def _list(line_type: str, number: str, element: Column) -> Column:
    # The elements of one line type in the order of their numbers.
    rows = F.collect_list(F.when(F.col("line_type") == line_type, F.struct(F.col(number).alias("number"), element.alias("element"))))
    return F.transform(F.sort_array(rows), lambda x: x["element"])


def gather_documents(documents: DataFrame, lines: DataFrame, distributions: DataFrame) -> dict[str, DataFrame]:
    """The staged tables ``ap_invoices``, ``requisitions`` and ``ap_payments``, and two side tables of child rows without a parent.

    A staged table has all columns of its source schema, null where the unit's
    tables have none. Lists are ordered by line number, ids by value. A payment
    distribution that names no invoice payment adds nothing to its payment's list.
    """
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in PARENT_TYPE.items() for x in pair]), F.col("line_type"))
    keys = ["document_id", "document_type"]
    # a type that no document has children of leads to no parent
    typed = lines.withColumn("document_type", F.when(F.col("line_type").isin(*PARENT_TYPE), kind))
    children = _tagged(typed, documents, keys)
    known = children.where("_known")
    below = _tagged(distributions, known.where("line_type = 'REQUISITION LINE'"), ["requisition_line_id"])
    ids = below.where("_known").groupBy("requisition_line_id").agg(F.sort_array(F.collect_list("distribution_id")).alias("distribution_ids"))

    invoices, requisitions = SOURCE_SCHEMAS["ap_invoices"], SOURCE_SCHEMAS["requisitions"]
    distribution_ids = F.coalesce("distribution_ids", F.array().cast("array<bigint>"))
    ordered = known.where("line_type = 'REQUISITION LINE'").join(ids, "requisition_line_id", "left")
    rows = ordered.unionByName(known.where("line_type <> 'REQUISITION LINE'"), allowMissingColumns=True)
    gathered = rows.groupBy(*keys).agg(
        _list("INVOICE LINE", "line_number", _element(invoices["lines"].dataType.elementType, line_number=F.col("line_number"), po_header_id=F.col("po_header_id"))).alias("invoice_lines"),
        _list("SCHEDULE", "line_number", _element(invoices["schedules"].dataType.elementType, payment_num=F.col("line_number"), **{
            c: F.col(c) for c in ("due_date", "discount_date", "second_discount_date", "third_discount_date")})).alias("schedules"),
        _list("REQUISITION LINE", "line_number", _element(requisitions["lines"].dataType.elementType, requisition_line_id=F.col("requisition_line_id"),
                                                          line_num=F.col("line_number"), distribution_ids=distribution_ids)).alias("requisition_lines"),
        F.sort_array(F.collect_list(F.when(F.col("line_type") == "PAYMENT DISTRIBUTION", F.col("invoice_payment_id")))).alias("invoice_payment_ids"),
    )
    whole = written(documents.join(gathered, keys, "left"))

    def staged(document_type: str, key: str, **lists: str) -> DataFrame:
        columns = {key: F.col("document_id")} | {name: F.coalesce(source, F.array()) for name, source in lists.items()}
        schema = SOURCE_SCHEMAS[TABLE_OF[document_type]]
        return whole.where(F.col("document_type") == document_type).select(*[
            (columns[f.name] if f.name in columns else F.col(f.name) if f.name in documents.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])

    return {
        "ap_invoices": staged("INVOICE", "invoice_id", lines="invoice_lines", schedules="schedules"),
        "requisitions": staged("REQUISITION", "requisition_header_id", lines="requisition_lines"),
        "ap_payments": staged("PAYMENT", "payment_history_id", invoice_payment_ids="invoice_payment_ids"),
        LINES_WITHOUT_PARENT: children.where("_known is null").select(*lines.columns),
        DISTRIBUTIONS_WITHOUT_PARENT: below.where("_known is null").select(*distributions.columns),
    }


def stage_ledger(t: P2PTables, dest: str) -> str:
    """Write the tables of :func:`gather_documents` to a new run folder of ``dest``; returns the committed folder."""
    run = new_run(dest)
    frames = gather_documents(t["src_documents"], t["src_document_lines"], t["src_req_distributions"])
    for name, df in frames.items():
        write_table(df, run, name)
    commit_run(t.spark, run, list(frames))
    return run


def documents_of(spark: SparkSession, run: str) -> DataFrame:
    """All staged documents of a run in one table: table_name, id, creation_date and the lists, null where a kind has no such list."""

    def fields(column: str, *names: str) -> Column:
        return F.transform(column, lambda x: F.struct(*[x[n].alias(n) for n in names]))

    lists = {
        "invoice_lines": ("ap_invoices", fields("lines", "line_number", "po_header_id")),
        "schedules": ("ap_invoices", fields("schedules", "payment_num", "due_date", "discount_date", "second_discount_date", "third_discount_date")),
        "requisition_lines": ("requisitions", fields("lines", "requisition_line_id", "distribution_ids")),
        "invoice_payment_ids": ("ap_payments", F.col("invoice_payment_ids")),
    }
    parts = []
    for name in TABLE_OF.values():
        key = SOURCE_SCHEMAS[name].fieldNames()[0]
        parts.append(spark.read.parquet(f"{run}/{name}").select(
            F.lit(name).alias("table_name"), F.col(key).alias("id"), "creation_date", *[value.alias(c) for c, (table, value) in lists.items() if table == name]))
    whole = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return whole.select("table_name", "id", "creation_date", *lists)


def with_ledger(t: P2PTables, run: str) -> P2PTables:
    """The source tables with the staged documents of a further unit added."""
    return t.replace(**{name: t[name].unionByName(t.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{run}/{name}")) for name in TABLE_OF.values()})
