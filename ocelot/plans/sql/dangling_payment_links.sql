WITH d AS (SELECT payment_history_id, unnest(invoice_payment_ids) AS ip FROM ap_payments),
listed AS (SELECT DISTINCT payment_history_id FROM d WHERE ip IS NOT NULL),
known AS (SELECT DISTINCT payment_history_id FROM d WHERE ip IN (SELECT invoice_payment_id FROM ap_invoice_payments))
SELECT payment_history_id, CASE WHEN payment_history_id IN (SELECT payment_history_id FROM listed) THEN 'all dangling' ELSE 'no distribution' END AS reason
FROM ap_payments WHERE payment_history_id NOT IN (SELECT payment_history_id FROM known)
