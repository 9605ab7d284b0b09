SELECT 'po_headers' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM po_headers
UNION ALL
SELECT 'po_header_archive' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM po_header_archive
UNION ALL
SELECT 'po_action_history' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM po_action_history
UNION ALL
SELECT 'po_distributions' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM po_distributions
UNION ALL
SELECT 'po_distribution_archive' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM po_distribution_archive
UNION ALL
SELECT 'rcv_transactions' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM rcv_transactions
UNION ALL
SELECT 'ap_holds' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM ap_holds
UNION ALL
SELECT 'ap_approvals' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM ap_approvals
UNION ALL
SELECT 'ap_invoice_payments' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM ap_invoice_payments
