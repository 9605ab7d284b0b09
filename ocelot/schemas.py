"""Declared schemas of the procure-to-pay source tables and the log's object types.

The twelve source tables are staged from an ERP purchasing (``po_*``,
``requisitions``, ``rcv_transactions``) and payables (``ap_*``) database.
Ten have a fixed column list; the two revision archives carry every column
the source catalog reports, so only their required columns are declared here
and the rest is discovered from the data at run time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(38, 10)


def _struct(spec: str, nested: dict[str, T.DataType] | None = None) -> T.StructType:
    """Build a nullable struct from ``"name type, ..."`` with types long/string/ts/dec."""
    kinds = {"long": _LONG, "string": _STR, "ts": _TS, "dec": _DEC}
    nested = nested or {}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, nested[kind] if kind in nested else kinds[kind], True))
    return T.StructType(fields)


PO_HEADERS = _struct(
    "po_header_id long, segment1 string, type_lookup_code string, org_id long, vendor_id long,"
    " vendor_site_id long, agent_id long, currency_code string, authorization_status string,"
    " creation_date ts, last_update_date ts, comments string"
)

PO_HEADER_ARCHIVE = _struct(
    "po_header_id long, revision_num long, last_update_date ts, last_updated_by long,"
    " last_update_login long, creation_date ts, created_by long, segment1 string,"
    " type_lookup_code string, vendor_id long, vendor_site_id long, agent_id long, terms_id long,"
    " ship_to_location_id long, bill_to_location_id long, currency_code string,"
    " authorization_status string, approved_flag string, approved_date ts, revised_date ts,"
    " submit_date ts, wf_item_key string, latest_external_flag string, closed_code string,"
    " cancel_flag string, amount_limit dec, blanket_total_amount dec, comments string,"
    " note_to_vendor string"
)

PO_ACTION_HISTORY = _struct(
    "object_id long, object_type_code string, object_sub_type_code string, sequence_num long,"
    " last_update_date ts, last_updated_by long, creation_date ts, created_by long,"
    " action_code string, action_date ts, employee_id long, note string"
)

PO_DISTRIBUTIONS = _struct(
    "po_distribution_id long, po_header_id long, po_line_id long, distribution_num long,"
    " quantity_ordered dec, code_combination_id long, deliver_to_location_id long,"
    " destination_type_code string, req_distribution_id long, creation_date ts, created_by long,"
    " last_update_date ts"
)

PO_DISTRIBUTION_ARCHIVE = _struct(
    "po_distribution_id long, revision_num long, last_update_date ts, last_updated_by long,"
    " po_header_id long, distribution_num long, quantity_ordered dec, quantity_delivered dec,"
    " quantity_billed dec, code_combination_id long, deliver_to_location_id long,"
    " destination_type_code string"
)

REQUISITION_LINE = _struct(
    "requisition_line_id long, line_num long, item_description string, quantity dec,"
    " unit_price dec, need_by_date ts, distribution_ids ids",
    {"ids": T.ArrayType(_LONG, True)},
)

REQUISITIONS = _struct(
    "requisition_header_id long, segment1 string, type_lookup_code string, preparer_id long,"
    " authorization_status string, description string, creation_date ts, last_update_date ts,"
    " lines lines",
    {"lines": T.ArrayType(REQUISITION_LINE, True)},
)

RCV_TRANSACTIONS = _struct(
    "transaction_id long, transaction_type string, transaction_date ts, creation_date ts,"
    " po_header_id long, po_distribution_id long, requisition_line_id long,"
    " parent_transaction_id long, shipment_header_id long, vendor_id long, quantity dec,"
    " unit_of_measure string, comments string"
)

INVOICE_LINE = _struct(
    "line_number long, line_type_lookup_code string, po_header_id long, amount dec,"
    " description string"
)

PAYMENT_SCHEDULE = _struct(
    "payment_num long, due_date string, discount_date string, second_discount_date string,"
    " third_discount_date string, amount_remaining dec, payment_status_flag string"
)

AP_INVOICES = _struct(
    "invoice_id long, invoice_num string, invoice_type_lookup_code string, org_id long,"
    " vendor_id long, vendor_site_id long, invoice_date ts, invoice_amount dec,"
    " invoice_currency_code string, description string, creation_date ts, last_update_date ts,"
    " lines lines, schedules schedules",
    {"lines": T.ArrayType(INVOICE_LINE, True), "schedules": T.ArrayType(PAYMENT_SCHEDULE, True)},
)

AP_HOLDS = _struct(
    "hold_id long, invoice_id long, hold_lookup_code string, hold_reason string, hold_date ts,"
    " release_lookup_code string, release_reason string, status_flag string, last_update_date ts"
)

AP_APPROVALS = _struct(
    "approval_history_id long, invoice_id long, iteration long, response string,"
    " approver_id long, amount_approved dec, approver_comments string, creation_date ts,"
    " last_update_date ts"
)

AP_INVOICE_PAYMENTS = _struct(
    "invoice_payment_id long, invoice_id long, check_id long, payment_num long, amount dec,"
    " accounting_date ts, reversal_flag string, reversal_inv_pmt_id long, creation_date ts,"
    " created_by long, last_update_date ts, last_updated_by long"
)

AP_PAYMENTS = _struct(
    "payment_history_id long, check_id long, transaction_type string, accounting_date ts,"
    " trx_base_amount dec, creation_date ts, created_by long, last_update_date ts,"
    " last_updated_by long, invoice_payment_ids ids",
    {"ids": T.ArrayType(_LONG, True)},
)

# Declared schema per source table name. For the two archives this is the
# column set the job needs at least; extra archive columns are welcome.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "po_headers": PO_HEADERS,
    "po_header_archive": PO_HEADER_ARCHIVE,
    "po_action_history": PO_ACTION_HISTORY,
    "po_distributions": PO_DISTRIBUTIONS,
    "po_distribution_archive": PO_DISTRIBUTION_ARCHIVE,
    "requisitions": REQUISITIONS,
    "rcv_transactions": RCV_TRANSACTIONS,
    "ap_invoices": AP_INVOICES,
    "ap_holds": AP_HOLDS,
    "ap_approvals": AP_APPROVALS,
    "ap_invoice_payments": AP_INVOICE_PAYMENTS,
    "ap_payments": AP_PAYMENTS,
}

# Source tables that the log does not read but other jobs do.
PO_LINES = _struct("po_line_id long, po_header_id long, line_num long, from_header_id long")
EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "po_lines": PO_LINES,
    # A further unit's documents, their child rows of all types, and the distributions of requisition lines.
    "src_documents": _struct(
        "document_id long, document_type string, creation_date ts, last_update_date ts, invoice_date ts,"
        " invoice_amount dec, vendor_id long, transaction_type string"
    ),
    "src_document_lines": _struct(
        "document_id long, line_type string, line_number long, po_header_id long, requisition_line_id long,"
        " invoice_payment_id long, due_date string, discount_date string, second_discount_date string, third_discount_date string"
    ),
    "src_req_distributions": _struct("distribution_id long, requisition_line_id long"),
}

# Tables whose columns come from the source catalog rather than a fixed list.
DISCOVERED_TABLES = ("po_header_archive", "po_distribution_archive")

# Columns an archive must have for revision diffs: key, revision number, change time.
ARCHIVE_REQUIRED = {
    "po_header_archive": ("po_header_id", "revision_num", "last_update_date"),
    "po_distribution_archive": ("po_distribution_id", "revision_num", "last_update_date"),
}

# Row key of each table, used by validation and staging.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "po_headers": ("po_header_id",),
    "po_header_archive": ("po_header_id", "revision_num"),
    "po_action_history": ("object_id", "object_type_code", "sequence_num"),
    "po_distributions": ("po_distribution_id",),
    "po_distribution_archive": ("po_distribution_id", "revision_num"),
    "requisitions": ("requisition_header_id",),
    "rcv_transactions": ("transaction_id",),
    "ap_invoices": ("invoice_id",),
    "ap_holds": ("hold_id",),
    "ap_approvals": ("approval_history_id",),
    "ap_invoice_payments": ("invoice_payment_id",),
    "ap_payments": ("payment_history_id",),
}

# Object types of the default log, in declaration order, with their id prefixes.
OBJECT_TYPES: tuple[str, ...] = (
    "order_objs",
    "invoice_objs",
    "payment_objs",
    "invpay_objs",
    "vendor_objs",
    "req_objs",
)

# The opt-in distribution object type, declared only when distribution events are on.
DISTR_TYPE = "distr_objs"

# Object id prefixes: an object id is its prefix followed by the decimal key.
PREFIX = {
    "order_objs": "ORDER_",
    "invoice_objs": "INVOICE_",
    "payment_objs": "PAYMENT_",
    "invpay_objs": "INVPAY_",
    "vendor_objs": "VENDOR_",
    "req_objs": "REQ_",
    "distr_objs": "DISTR_",
}

# Header archive columns that are bookkeeping and never count as a change.
HEADER_IGNORED = (
    "latest_external_flag",
    "approved_date",
    "last_updated_by",
    "revision_num",
    "revised_date",
    "submit_date",
    "wf_item_key",
    "last_update_login",
)

# Distribution archive columns that never count as a change.
DISTRIBUTION_IGNORED = ("last_updated_by", "revision_num")

# Payment-schedule date fields that give deadline events, in schedule order.
SCHEDULE_DATE_FIELDS = ("due_date", "discount_date", "second_discount_date", "third_discount_date")


def flat_event_schema(object_types: tuple[str, ...] = OBJECT_TYPES) -> T.StructType:
    """Schema of a flat event frame: activity, time and one id list per object type."""
    fields = [T.StructField("activity", _STR, True), T.StructField("ts", _TS, True)]
    fields += [T.StructField(t, T.ArrayType(_STR, False), False) for t in object_types]
    return T.StructType(fields)
