SELECT 'ORDER DISTRIBUTION' AS activity, last_update_date AS ts, list_filter(['ORDER_' || po_header_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs, list_filter(['DISTR_' || po_distribution_id], lambda x: x IS NOT NULL) AS distr_objs
FROM po_distributions
WHERE (TRUE) AND 'ORDER DISTRIBUTION' IS NOT NULL AND last_update_date IS NOT NULL
