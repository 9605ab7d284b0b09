SELECT activity, count(*) AS events FROM (
SELECT * FROM (
WITH invoiced AS (
  SELECT DISTINCT line.po_header_id AS po_header_id FROM (SELECT unnest(lines) AS line FROM ap_invoices)
  WHERE line.po_header_id IS NOT NULL),
vendors AS (
  SELECT po_header_id, list_sort(list_distinct(list('VENDOR_' || vendor_id))) AS vendor_objs
  FROM po_headers WHERE vendor_id IS NOT NULL AND po_header_id IS NOT NULL GROUP BY po_header_id)
SELECT (a.object_type_code || ' ' || a.action_code) AS activity, a.creation_date AS ts, list_filter(['ORDER_' || a.object_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, coalesce(v.vendor_objs, []::VARCHAR[]) AS vendor_objs, []::VARCHAR[] AS req_objs
FROM po_action_history a LEFT JOIN vendors v ON v.po_header_id = a.object_id
WHERE (a.object_id IN (SELECT po_header_id FROM invoiced))
)
UNION ALL
SELECT * FROM (
SELECT 'GOODS RECEIPT' AS activity, creation_date AS ts, list_filter(['ORDER_' || po_header_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM rcv_transactions
WHERE (transaction_type = 'RECEIVE' AND po_header_id IS NOT NULL)
)
UNION ALL
SELECT * FROM (
WITH req_lines AS (SELECT requisition_header_id, creation_date, unnest(lines) AS line FROM requisitions),
req_dists AS (SELECT requisition_header_id, creation_date, line.requisition_line_id AS requisition_line_id,
                     unnest(line.distribution_ids) AS distribution_id FROM req_lines),
paths AS (
  SELECT d.requisition_header_id, d.requisition_line_id, d.distribution_id, p.po_distribution_id, p.po_header_id, d.creation_date
  FROM req_dists d JOIN po_distributions p ON p.req_distribution_id = d.distribution_id)
SELECT 'CREATE PURCHASE REQUISITION' AS activity, creation_date AS ts, list_filter(['ORDER_' || po_header_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, list_filter(['REQ_' || requisition_header_id], lambda x: x IS NOT NULL) AS req_objs
FROM paths
WHERE (TRUE)
)
UNION ALL
SELECT * FROM (
WITH inv_orders AS (
  SELECT invoice_id, list_sort(list_distinct(list('ORDER_' || po_header_id))) AS order_objs
  FROM (SELECT invoice_id, line.po_header_id AS po_header_id FROM (SELECT invoice_id, unnest(lines) AS line FROM ap_invoices))
  WHERE po_header_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY invoice_id)
SELECT 'INVOICE CREATED' AS activity, s.creation_date AS ts, coalesce(o.order_objs, []::VARCHAR[]) AS order_objs, list_filter(['INVOICE_' || s.invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, list_filter(['VENDOR_' || s.vendor_id], lambda x: x IS NOT NULL) AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_invoices s LEFT JOIN inv_orders o USING (invoice_id)
WHERE (TRUE)
)
UNION ALL
SELECT * FROM (
WITH inv_orders AS (
  SELECT invoice_id, list_sort(list_distinct(list('ORDER_' || po_header_id))) AS order_objs
  FROM (SELECT invoice_id, line.po_header_id AS po_header_id FROM (SELECT invoice_id, unnest(lines) AS line FROM ap_invoices))
  WHERE po_header_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY invoice_id)
SELECT 'INVOICE HELD' AS activity, s.hold_date AS ts, coalesce(o.order_objs, []::VARCHAR[]) AS order_objs, list_filter(['INVOICE_' || s.invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_holds s LEFT JOIN inv_orders o USING (invoice_id)
WHERE (TRUE)
)
UNION ALL
SELECT * FROM (
WITH inv_orders AS (
  SELECT invoice_id, list_sort(list_distinct(list('ORDER_' || po_header_id))) AS order_objs
  FROM (SELECT invoice_id, line.po_header_id AS po_header_id FROM (SELECT invoice_id, unnest(lines) AS line FROM ap_invoices))
  WHERE po_header_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY invoice_id)
SELECT 'INVOICE RELEASED' AS activity, s.last_update_date AS ts, coalesce(o.order_objs, []::VARCHAR[]) AS order_objs, list_filter(['INVOICE_' || s.invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_holds s LEFT JOIN inv_orders o USING (invoice_id)
WHERE (s.release_lookup_code IS NOT NULL)
)
UNION ALL
SELECT * FROM (
WITH inv_orders AS (
  SELECT invoice_id, list_sort(list_distinct(list('ORDER_' || po_header_id))) AS order_objs
  FROM (SELECT invoice_id, line.po_header_id AS po_header_id FROM (SELECT invoice_id, unnest(lines) AS line FROM ap_invoices))
  WHERE po_header_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY invoice_id)
SELECT ('INVOICE ' || s.response) AS activity, s.last_update_date AS ts, coalesce(o.order_objs, []::VARCHAR[]) AS order_objs, list_filter(['INVOICE_' || s.invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_approvals s LEFT JOIN inv_orders o USING (invoice_id)
WHERE (TRUE)
)
UNION ALL
SELECT * FROM (
WITH sched AS (SELECT invoice_id, unnest(schedules) AS s FROM ap_invoices),
dates AS (
  SELECT invoice_id, 'DUE_DATE' AS field, s.due_date AS raw FROM sched
  UNION ALL SELECT invoice_id, 'DISCOUNT_DATE', s.discount_date FROM sched
  UNION ALL SELECT invoice_id, 'SECOND_DISCOUNT_DATE', s.second_discount_date FROM sched
  UNION ALL SELECT invoice_id, 'THIRD_DISCOUNT_DATE', s.third_discount_date FROM sched),
trimmed AS (SELECT invoice_id, field, raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS txt FROM dates),
parsed AS (
  SELECT invoice_id, field, raw,
    CASE WHEN regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN TRY_CAST(replace(txt, 'T', ' ') AS TIMESTAMP) END AS iso_at,
    CASE WHEN regexp_full_match(txt, '[0-9]{2}-(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{2}')
         THEN TRY_CAST('20' || substr(txt, 8, 2) || '-' || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], substr(txt, 4, 3)) AS VARCHAR), 2, '0') || '-' || substr(txt, 1, 2) AS TIMESTAMP) END AS dmy_at
  FROM trimmed)
SELECT ('INVOICE ' || field) AS activity, (iso_at + INTERVAL 23 HOUR + INTERVAL 59 MINUTE) AS ts, []::VARCHAR[] AS order_objs, list_filter(['INVOICE_' || invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM parsed
WHERE (iso_at IS NOT NULL)
)
UNION ALL
SELECT * FROM (
WITH pay_inv AS (
  SELECT d.payment_history_id, list_sort(list_distinct(list('INVOICE_' || p.invoice_id) FILTER (WHERE p.invoice_id IS NOT NULL))) AS invoice_objs
  FROM (SELECT payment_history_id, unnest(invoice_payment_ids) AS ip FROM ap_payments) d
  LEFT JOIN ap_invoice_payments p ON p.invoice_payment_id = d.ip
  WHERE d.ip IS NOT NULL
  GROUP BY d.payment_history_id)
SELECT a.transaction_type AS activity, a.creation_date AS ts, []::VARCHAR[] AS order_objs, coalesce(pi.invoice_objs, []::VARCHAR[]) AS invoice_objs, list_filter(['PAYMENT_' || a.payment_history_id], lambda x: x IS NOT NULL) AS payment_objs, list_sort(list_distinct(list_transform(list_filter(a.invoice_payment_ids, lambda x: x IS NOT NULL), lambda x: 'INVPAY_' || x))) AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_payments a LEFT JOIN pay_inv pi USING (payment_history_id)
WHERE (TRUE)
)
UNION ALL
SELECT * FROM (
SELECT 'INVOICE REVERSED' AS activity, last_update_date AS ts, []::VARCHAR[] AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, list_sort(list_distinct(['INVPAY_' || reversal_inv_pmt_id, 'INVPAY_' || invoice_payment_id])) AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_invoice_payments
WHERE (reversal_inv_pmt_id IS NOT NULL)
)
UNION ALL
SELECT * FROM (
WITH revised AS (
  SELECT * FROM po_header_archive WHERE po_header_id IN (SELECT po_header_id FROM po_header_archive WHERE revision_num >= 1)),
stepped AS (
  SELECT po_header_id, revision_num, last_update_date, creation_date, created_by, segment1, type_lookup_code, vendor_id, vendor_site_id, agent_id, terms_id, ship_to_location_id, bill_to_location_id, currency_code, authorization_status, approved_flag, closed_code, cancel_flag, amount_limit, blanket_total_amount, comments, note_to_vendor, lag(creation_date) OVER win AS p_creation_date, lag(created_by) OVER win AS p_created_by, lag(segment1) OVER win AS p_segment1, lag(type_lookup_code) OVER win AS p_type_lookup_code, lag(vendor_id) OVER win AS p_vendor_id, lag(vendor_site_id) OVER win AS p_vendor_site_id, lag(agent_id) OVER win AS p_agent_id, lag(terms_id) OVER win AS p_terms_id, lag(ship_to_location_id) OVER win AS p_ship_to_location_id, lag(bill_to_location_id) OVER win AS p_bill_to_location_id, lag(currency_code) OVER win AS p_currency_code, lag(authorization_status) OVER win AS p_authorization_status, lag(approved_flag) OVER win AS p_approved_flag, lag(closed_code) OVER win AS p_closed_code, lag(cancel_flag) OVER win AS p_cancel_flag, lag(amount_limit) OVER win AS p_amount_limit, lag(blanket_total_amount) OVER win AS p_blanket_total_amount, lag(comments) OVER win AS p_comments, lag(note_to_vendor) OVER win AS p_note_to_vendor, row_number() OVER win AS rn
  FROM revised
  WINDOW win AS (PARTITION BY po_header_id ORDER BY revision_num ASC NULLS FIRST, last_update_date ASC NULLS FIRST)),
diffs AS (
  SELECT po_header_id, revision_num, last_update_date AS ts,
    list_filter([CASE WHEN agent_id IS DISTINCT FROM p_agent_id THEN {'field': 'AGENT_ID', 'old_value': CAST(p_agent_id AS VARCHAR), 'new_value': CAST(agent_id AS VARCHAR)} END, CASE WHEN amount_limit IS DISTINCT FROM p_amount_limit THEN {'field': 'AMOUNT_LIMIT', 'old_value': CAST(p_amount_limit AS VARCHAR), 'new_value': CAST(amount_limit AS VARCHAR)} END, CASE WHEN approved_flag IS DISTINCT FROM p_approved_flag THEN {'field': 'APPROVED_FLAG', 'old_value': CAST(p_approved_flag AS VARCHAR), 'new_value': CAST(approved_flag AS VARCHAR)} END, CASE WHEN authorization_status IS DISTINCT FROM p_authorization_status THEN {'field': 'AUTHORIZATION_STATUS', 'old_value': CAST(p_authorization_status AS VARCHAR), 'new_value': CAST(authorization_status AS VARCHAR)} END, CASE WHEN bill_to_location_id IS DISTINCT FROM p_bill_to_location_id THEN {'field': 'BILL_TO_LOCATION_ID', 'old_value': CAST(p_bill_to_location_id AS VARCHAR), 'new_value': CAST(bill_to_location_id AS VARCHAR)} END, CASE WHEN blanket_total_amount IS DISTINCT FROM p_blanket_total_amount THEN {'field': 'BLANKET_TOTAL_AMOUNT', 'old_value': CAST(p_blanket_total_amount AS VARCHAR), 'new_value': CAST(blanket_total_amount AS VARCHAR)} END, CASE WHEN cancel_flag IS DISTINCT FROM p_cancel_flag THEN {'field': 'CANCEL_FLAG', 'old_value': CAST(p_cancel_flag AS VARCHAR), 'new_value': CAST(cancel_flag AS VARCHAR)} END, CASE WHEN closed_code IS DISTINCT FROM p_closed_code THEN {'field': 'CLOSED_CODE', 'old_value': CAST(p_closed_code AS VARCHAR), 'new_value': CAST(closed_code AS VARCHAR)} END, CASE WHEN comments IS DISTINCT FROM p_comments THEN {'field': 'COMMENTS', 'old_value': CAST(p_comments AS VARCHAR), 'new_value': CAST(comments AS VARCHAR)} END, CASE WHEN created_by IS DISTINCT FROM p_created_by THEN {'field': 'CREATED_BY', 'old_value': CAST(p_created_by AS VARCHAR), 'new_value': CAST(created_by AS VARCHAR)} END, CASE WHEN creation_date IS DISTINCT FROM p_creation_date THEN {'field': 'CREATION_DATE', 'old_value': strftime(p_creation_date, '%Y-%m-%d %H:%M:%S.%f'), 'new_value': strftime(creation_date, '%Y-%m-%d %H:%M:%S.%f')} END, CASE WHEN currency_code IS DISTINCT FROM p_currency_code THEN {'field': 'CURRENCY_CODE', 'old_value': CAST(p_currency_code AS VARCHAR), 'new_value': CAST(currency_code AS VARCHAR)} END, CASE WHEN note_to_vendor IS DISTINCT FROM p_note_to_vendor THEN {'field': 'NOTE_TO_VENDOR', 'old_value': CAST(p_note_to_vendor AS VARCHAR), 'new_value': CAST(note_to_vendor AS VARCHAR)} END, CASE WHEN segment1 IS DISTINCT FROM p_segment1 THEN {'field': 'SEGMENT1', 'old_value': CAST(p_segment1 AS VARCHAR), 'new_value': CAST(segment1 AS VARCHAR)} END, CASE WHEN ship_to_location_id IS DISTINCT FROM p_ship_to_location_id THEN {'field': 'SHIP_TO_LOCATION_ID', 'old_value': CAST(p_ship_to_location_id AS VARCHAR), 'new_value': CAST(ship_to_location_id AS VARCHAR)} END, CASE WHEN terms_id IS DISTINCT FROM p_terms_id THEN {'field': 'TERMS_ID', 'old_value': CAST(p_terms_id AS VARCHAR), 'new_value': CAST(terms_id AS VARCHAR)} END, CASE WHEN type_lookup_code IS DISTINCT FROM p_type_lookup_code THEN {'field': 'TYPE_LOOKUP_CODE', 'old_value': CAST(p_type_lookup_code AS VARCHAR), 'new_value': CAST(type_lookup_code AS VARCHAR)} END, CASE WHEN vendor_id IS DISTINCT FROM p_vendor_id THEN {'field': 'VENDOR_ID', 'old_value': CAST(p_vendor_id AS VARCHAR), 'new_value': CAST(vendor_id AS VARCHAR)} END, CASE WHEN vendor_site_id IS DISTINCT FROM p_vendor_site_id THEN {'field': 'VENDOR_SITE_ID', 'old_value': CAST(p_vendor_site_id AS VARCHAR), 'new_value': CAST(vendor_site_id AS VARCHAR)} END], lambda x: x IS NOT NULL) AS changes
  FROM stepped WHERE rn > 1),
labelled AS (SELECT *, 'Changed ' || array_to_string(list_transform(changes, lambda x: x.field), '+') AS activity
  FROM diffs WHERE len(changes) > 0 AND ts IS NOT NULL),
vendors AS (
  SELECT po_header_id, list_sort(list_distinct(list('VENDOR_' || vendor_id))) AS vendor_objs
  FROM po_headers WHERE vendor_id IS NOT NULL AND po_header_id IS NOT NULL GROUP BY po_header_id),
kept AS (SELECT * FROM labelled WHERE activity IN (SELECT activity FROM labelled GROUP BY activity HAVING count(*) >= 2))
SELECT k.activity AS activity, k.ts AS ts, list_filter(['ORDER_' || k.po_header_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, coalesce(v.vendor_objs, []::VARCHAR[]) AS vendor_objs, []::VARCHAR[] AS req_objs
FROM kept k LEFT JOIN vendors v ON v.po_header_id = k.po_header_id
WHERE (TRUE) AND k.activity IS NOT NULL AND k.ts IS NOT NULL
)
) WHERE activity IS NOT NULL GROUP BY activity
