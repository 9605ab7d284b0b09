SELECT 'po_headers' AS table_name, count(*) AS rows FROM po_headers
UNION ALL
SELECT 'po_action_history' AS table_name, count(*) AS rows FROM po_action_history
UNION ALL
SELECT 'po_distributions' AS table_name, count(*) AS rows FROM po_distributions
UNION ALL
SELECT 'requisitions' AS table_name, count(*) AS rows FROM requisitions
UNION ALL
SELECT 'rcv_transactions' AS table_name, count(*) AS rows FROM rcv_transactions
UNION ALL
SELECT 'ap_invoices' AS table_name, count(*) AS rows FROM ap_invoices
UNION ALL
SELECT 'ap_holds' AS table_name, count(*) AS rows FROM ap_holds
UNION ALL
SELECT 'ap_approvals' AS table_name, count(*) AS rows FROM ap_approvals
UNION ALL
SELECT 'ap_invoice_payments' AS table_name, count(*) AS rows FROM ap_invoice_payments
UNION ALL
SELECT 'ap_payments' AS table_name, count(*) AS rows FROM ap_payments
UNION ALL
SELECT 'po_header_archive', count(*) FROM po_header_archive WHERE po_header_id IN (SELECT po_header_id FROM po_header_archive WHERE revision_num >= 1)
UNION ALL
SELECT 'po_distribution_archive', count(*) FROM po_distribution_archive WHERE po_distribution_id IN (SELECT po_distribution_id FROM po_distribution_archive WHERE revision_num >= 1)
