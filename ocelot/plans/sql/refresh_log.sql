WITH refreshed AS ({log_events}),
stored AS (
  WITH po_action_history AS (SELECT * FROM po_action_history WHERE last_update_date < TIMESTAMP '2024-07-01'),
  po_headers AS (SELECT * FROM po_headers WHERE last_update_date < TIMESTAMP '2024-07-01'),
  po_header_archive AS (SELECT * FROM po_header_archive WHERE last_update_date < TIMESTAMP '2024-07-01'),
  rcv_transactions AS (SELECT * FROM rcv_transactions WHERE creation_date < TIMESTAMP '2024-07-01'),
  requisitions AS (SELECT * FROM requisitions WHERE last_update_date < TIMESTAMP '2024-07-01'),
  po_distributions AS (SELECT * FROM po_distributions WHERE last_update_date < TIMESTAMP '2024-07-01'),
  ap_invoices AS (SELECT * FROM ap_invoices WHERE last_update_date < TIMESTAMP '2024-07-01'),
  ap_holds AS (SELECT * FROM ap_holds WHERE last_update_date < TIMESTAMP '2024-07-01'),
  ap_approvals AS (SELECT * FROM ap_approvals WHERE last_update_date < TIMESTAMP '2024-07-01'),
  ap_invoice_payments AS (SELECT * FROM ap_invoice_payments WHERE last_update_date < TIMESTAMP '2024-07-01'),
  ap_payments AS (SELECT * FROM ap_payments WHERE last_update_date < TIMESTAMP '2024-07-01')
  SELECT * FROM ({log_events}))
SELECT *, 'added' AS change FROM refreshed WHERE event_id NOT IN (SELECT event_id FROM stored)
UNION ALL
SELECT *, 'removed' FROM stored WHERE event_id NOT IN (SELECT event_id FROM refreshed)
