WITH {event_relations}
SELECT event_id AS id, activity AS type, ts AS time,
  list_sort(list_transform(list_sort(flatten([order_objs, invoice_objs, payment_objs, invpay_objs, vendor_objs, req_objs])), lambda x: {'objectId': x, 'qualifier': CAST(NULL AS VARCHAR)})) AS relationships
FROM events
