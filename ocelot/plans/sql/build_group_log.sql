WITH staged AS ({extract_from_relational}),
ap_invoices AS (
  SELECT invoice_id, vendor_id, creation_date, list_transform(lines, lambda x: {'po_header_id': x.po_header_id}) AS lines,
    list_transform(schedules, lambda x: {'due_date': x.due_date, 'discount_date': x.discount_date,
      'second_discount_date': x.second_discount_date, 'third_discount_date': x.third_discount_date}) AS schedules FROM ap_invoices
  UNION ALL
  SELECT id, d.vendor_id, s.creation_date, list_transform(invoice_lines, lambda x: {'po_header_id': x.po_header_id}),
    list_transform(schedules, lambda x: {'due_date': x.due_date, 'discount_date': x.discount_date,
      'second_discount_date': x.second_discount_date, 'third_discount_date': x.third_discount_date})
  FROM staged s JOIN src_documents d ON d.document_id = s.id WHERE table_name = 'ap_invoices'),
requisitions AS (
  SELECT requisition_header_id, creation_date, list_transform(lines, lambda x: {'requisition_line_id': x.requisition_line_id, 'distribution_ids': x.distribution_ids}) AS lines FROM requisitions
  UNION ALL
  SELECT id, creation_date, requisition_lines FROM staged WHERE table_name = 'requisitions'),
ap_payments AS (
  SELECT payment_history_id, transaction_type, creation_date, invoice_payment_ids FROM ap_payments
  UNION ALL
  SELECT id, d.transaction_type, s.creation_date, invoice_payment_ids FROM staged s JOIN src_documents d ON d.document_id = s.id WHERE table_name = 'ap_payments')
SELECT * FROM ({log_events})
