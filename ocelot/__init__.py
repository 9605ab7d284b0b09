"""ocelot: object-centric event logs from procure-to-pay ERP tables, on Spark.

The package turns purchasing and payables tables (orders, revisions,
workflow actions, requisitions, receipts, invoices, holds, approvals,
payments) into an OCEL 2.0 event log: events with content-derived ids,
the business objects they involve, event-to-object relations and the
field-level change history of orders. Everything runs as Spark DataFrame
plans; no table data passes through the driver.
"""

__version__ = "0.1.0"
