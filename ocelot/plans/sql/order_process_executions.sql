WITH RECURSIVE refs AS (
  SELECT row_number() OVER () AS event, order_objs, invoice_objs, payment_objs, invpay_objs, req_objs FROM ({flat_event_log})),
objects AS (
  SELECT event, unnest(order_objs) AS id, 'ORDER_OBJS' AS type FROM refs UNION ALL
  SELECT event, unnest(invoice_objs), 'INVOICE_OBJS' FROM refs UNION ALL
  SELECT event, unnest(payment_objs), 'PAYMENT_OBJS' FROM refs UNION ALL
  SELECT event, unnest(invpay_objs), 'INVPAY_OBJS' FROM refs UNION ALL
  SELECT event, unnest(req_objs), 'REQ_OBJS' FROM refs),
edges AS (SELECT DISTINCT a.id AS a, b.id AS b, b.type FROM objects a JOIN objects b USING (event) WHERE a.type <> b.type AND b.type <> 'ORDER_OBJS'),
d0 AS (SELECT DISTINCT id AS order_id, id AS object_id, type AS object_type, 0 AS distance FROM objects WHERE type = 'ORDER_OBJS'),
d1 AS (SELECT DISTINCT order_id, b, type, 1 FROM d0 JOIN edges ON a = object_id),
m1 AS (SELECT * FROM d0 UNION ALL SELECT * FROM d1),
d2 AS (SELECT DISTINCT m.order_id, e.b, e.type, 2 FROM m1 m JOIN edges e ON e.a = m.object_id
  WHERE m.distance = 1 AND (m.order_id, e.type) NOT IN (SELECT (order_id, object_type) FROM m1)),
m2 AS (SELECT * FROM m1 UNION ALL SELECT * FROM d2),
d3 AS (SELECT DISTINCT m.order_id, e.b, e.type, 3 FROM m2 m JOIN edges e ON e.a = m.object_id
  WHERE m.distance = 2 AND (m.order_id, e.type) NOT IN (SELECT (order_id, object_type) FROM m2)),
m3 AS (SELECT * FROM m2 UNION ALL SELECT * FROM d3),
d4 AS (SELECT DISTINCT m.order_id, e.b, e.type, 4 FROM m3 m JOIN edges e ON e.a = m.object_id
  WHERE m.distance = 3 AND (m.order_id, e.type) NOT IN (SELECT (order_id, object_type) FROM m3))
SELECT order_id, object_id, object_type, CAST(distance AS BIGINT) AS distance FROM (SELECT * FROM m3 UNION ALL SELECT * FROM d4)
