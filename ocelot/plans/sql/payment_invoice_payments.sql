SELECT payment_history_id, list_sort(list_distinct(list('INVPAY_' || invoice_payment_id))) AS invpay_objs FROM
  (SELECT payment_history_id, unnest(invoice_payment_ids) AS invoice_payment_id FROM ap_payments) WHERE invoice_payment_id IS NOT NULL
GROUP BY payment_history_id
