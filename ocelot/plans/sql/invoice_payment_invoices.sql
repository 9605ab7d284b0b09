SELECT invoice_payment_id, list_sort(list_distinct(list('INVOICE_' || invoice_id) FILTER (WHERE invoice_id IS NOT NULL))) AS invoice_objs
FROM ap_invoice_payments WHERE invoice_payment_id IS NOT NULL GROUP BY invoice_payment_id
