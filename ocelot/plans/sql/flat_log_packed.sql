SELECT activity, ts,
  CASE WHEN len(order_objs) > 0 THEN array_to_string(order_objs, ' AND ') END AS order_objs,
  CASE WHEN len(invoice_objs) > 0 THEN array_to_string(invoice_objs, ' AND ') END AS invoice_objs,
  CASE WHEN len(payment_objs) > 0 THEN array_to_string(payment_objs, ' AND ') END AS payment_objs,
  CASE WHEN len(invpay_objs) > 0 THEN array_to_string(invpay_objs, ' AND ') END AS invpay_objs,
  CASE WHEN len(vendor_objs) > 0 THEN array_to_string(vendor_objs, ' AND ') END AS vendor_objs,
  CASE WHEN len(req_objs) > 0 THEN array_to_string(req_objs, ' AND ') END AS req_objs
FROM (
{flat_event_log}
)
