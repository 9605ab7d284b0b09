SELECT 'INVOICE REVERSED' AS activity, last_update_date AS ts, []::VARCHAR[] AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, list_sort(list_distinct(['INVPAY_' || reversal_inv_pmt_id, 'INVPAY_' || invoice_payment_id])) AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_invoice_payments
WHERE (reversal_inv_pmt_id IS NOT NULL) AND 'INVOICE REVERSED' IS NOT NULL AND last_update_date IS NOT NULL
