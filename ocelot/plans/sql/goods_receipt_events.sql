SELECT 'GOODS RECEIPT' AS activity, creation_date AS ts, list_filter(['ORDER_' || po_header_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM rcv_transactions
WHERE (transaction_type = 'RECEIVE' AND po_header_id IS NOT NULL) AND 'GOODS RECEIPT' IS NOT NULL AND creation_date IS NOT NULL
