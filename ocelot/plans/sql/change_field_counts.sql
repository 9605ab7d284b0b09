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
ch AS (
SELECT 'ORDER_' || po_header_id AS object_id, 'ORDER_OBJS' AS object_type, ts, c.field AS field, c.old_value AS old_value, c.new_value AS new_value
FROM (SELECT po_header_id, ts, unnest(changes) AS c FROM diffs WHERE len(changes) > 0 AND ts IS NOT NULL))
SELECT field, count(*) AS changes, count(DISTINCT object_id) AS orders FROM ch GROUP BY field
