WITH req_lines AS (SELECT requisition_header_id, creation_date, unnest(lines) AS line FROM requisitions),
req_dists AS (SELECT requisition_header_id, creation_date, line.requisition_line_id AS requisition_line_id,
                     unnest(line.distribution_ids) AS distribution_id FROM req_lines),
paths AS (
  SELECT d.requisition_header_id, d.requisition_line_id, d.distribution_id, p.po_distribution_id, p.po_header_id, d.creation_date
  FROM req_dists d JOIN po_distributions p ON p.req_distribution_id = d.distribution_id)
SELECT 'CREATE PURCHASE REQUISITION' AS activity, creation_date AS ts, list_filter(['ORDER_' || po_header_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, list_filter(['REQ_' || requisition_header_id], lambda x: x IS NOT NULL) AS req_objs
FROM paths
WHERE (TRUE) AND 'CREATE PURCHASE REQUISITION' IS NOT NULL AND creation_date IS NOT NULL
