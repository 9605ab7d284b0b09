SELECT 'po_headers' AS table_name,
  (SELECT count(*) FROM po_headers) AS rows,
  (SELECT count(*) FROM po_headers WHERE po_header_id IS NULL) AS null_keys,
  (SELECT count(*) FROM po_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM po_headers)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT po_header_id FROM (SELECT DISTINCT * FROM po_headers) WHERE po_header_id IS NOT NULL GROUP BY po_header_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'po_header_archive' AS table_name,
  (SELECT count(*) FROM po_header_archive) AS rows,
  (SELECT count(*) FROM po_header_archive WHERE po_header_id IS NULL OR revision_num IS NULL) AS null_keys,
  (SELECT count(*) FROM po_header_archive) - (SELECT count(*) FROM (SELECT DISTINCT * FROM po_header_archive)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT po_header_id, revision_num FROM (SELECT DISTINCT * FROM po_header_archive) WHERE po_header_id IS NOT NULL AND revision_num IS NOT NULL GROUP BY po_header_id, revision_num HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'po_action_history' AS table_name,
  (SELECT count(*) FROM po_action_history) AS rows,
  (SELECT count(*) FROM po_action_history WHERE object_id IS NULL OR object_type_code IS NULL OR sequence_num IS NULL) AS null_keys,
  (SELECT count(*) FROM po_action_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM po_action_history)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT object_id, object_type_code, sequence_num FROM (SELECT DISTINCT * FROM po_action_history) WHERE object_id IS NOT NULL AND object_type_code IS NOT NULL AND sequence_num IS NOT NULL GROUP BY object_id, object_type_code, sequence_num HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'po_distributions' AS table_name,
  (SELECT count(*) FROM po_distributions) AS rows,
  (SELECT count(*) FROM po_distributions WHERE po_distribution_id IS NULL) AS null_keys,
  (SELECT count(*) FROM po_distributions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM po_distributions)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT po_distribution_id FROM (SELECT DISTINCT * FROM po_distributions) WHERE po_distribution_id IS NOT NULL GROUP BY po_distribution_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'po_distribution_archive' AS table_name,
  (SELECT count(*) FROM po_distribution_archive) AS rows,
  (SELECT count(*) FROM po_distribution_archive WHERE po_distribution_id IS NULL OR revision_num IS NULL) AS null_keys,
  (SELECT count(*) FROM po_distribution_archive) - (SELECT count(*) FROM (SELECT DISTINCT * FROM po_distribution_archive)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT po_distribution_id, revision_num FROM (SELECT DISTINCT * FROM po_distribution_archive) WHERE po_distribution_id IS NOT NULL AND revision_num IS NOT NULL GROUP BY po_distribution_id, revision_num HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'requisitions' AS table_name,
  (SELECT count(*) FROM requisitions) AS rows,
  (SELECT count(*) FROM requisitions WHERE requisition_header_id IS NULL) AS null_keys,
  (SELECT count(*) FROM requisitions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM requisitions)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT requisition_header_id FROM (SELECT DISTINCT * FROM requisitions) WHERE requisition_header_id IS NOT NULL GROUP BY requisition_header_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'rcv_transactions' AS table_name,
  (SELECT count(*) FROM rcv_transactions) AS rows,
  (SELECT count(*) FROM rcv_transactions WHERE transaction_id IS NULL) AS null_keys,
  (SELECT count(*) FROM rcv_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rcv_transactions)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT transaction_id FROM (SELECT DISTINCT * FROM rcv_transactions) WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'ap_invoices' AS table_name,
  (SELECT count(*) FROM ap_invoices) AS rows,
  (SELECT count(*) FROM ap_invoices WHERE invoice_id IS NULL) AS null_keys,
  (SELECT count(*) FROM ap_invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ap_invoices)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT invoice_id FROM (SELECT DISTINCT * FROM ap_invoices) WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'ap_holds' AS table_name,
  (SELECT count(*) FROM ap_holds) AS rows,
  (SELECT count(*) FROM ap_holds WHERE hold_id IS NULL) AS null_keys,
  (SELECT count(*) FROM ap_holds) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ap_holds)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT hold_id FROM (SELECT DISTINCT * FROM ap_holds) WHERE hold_id IS NOT NULL GROUP BY hold_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'ap_approvals' AS table_name,
  (SELECT count(*) FROM ap_approvals) AS rows,
  (SELECT count(*) FROM ap_approvals WHERE approval_history_id IS NULL) AS null_keys,
  (SELECT count(*) FROM ap_approvals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ap_approvals)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT approval_history_id FROM (SELECT DISTINCT * FROM ap_approvals) WHERE approval_history_id IS NOT NULL GROUP BY approval_history_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'ap_invoice_payments' AS table_name,
  (SELECT count(*) FROM ap_invoice_payments) AS rows,
  (SELECT count(*) FROM ap_invoice_payments WHERE invoice_payment_id IS NULL) AS null_keys,
  (SELECT count(*) FROM ap_invoice_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ap_invoice_payments)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT invoice_payment_id FROM (SELECT DISTINCT * FROM ap_invoice_payments) WHERE invoice_payment_id IS NOT NULL GROUP BY invoice_payment_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'ap_payments' AS table_name,
  (SELECT count(*) FROM ap_payments) AS rows,
  (SELECT count(*) FROM ap_payments WHERE payment_history_id IS NULL) AS null_keys,
  (SELECT count(*) FROM ap_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ap_payments)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT payment_history_id FROM (SELECT DISTINCT * FROM ap_payments) WHERE payment_history_id IS NOT NULL GROUP BY payment_history_id HAVING count(*) > 1)) AS conflicting_keys
