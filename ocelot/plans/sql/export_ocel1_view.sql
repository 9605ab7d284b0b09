WITH {event_relations}
SELECT event_id, activity, ts, list_sort(flatten([order_objs, invoice_objs, payment_objs, invpay_objs, vendor_objs, req_objs])) AS omap FROM events
