SELECT payment_history_id, invoice_payment_id FROM
  (SELECT payment_history_id, unnest(invoice_payment_ids) AS invoice_payment_id FROM ap_payments) WHERE invoice_payment_id IS NOT NULL
