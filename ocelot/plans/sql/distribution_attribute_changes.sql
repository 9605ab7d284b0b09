WITH revised AS (
  SELECT * FROM po_distribution_archive WHERE po_distribution_id IN (SELECT po_distribution_id FROM po_distribution_archive WHERE revision_num >= 1)),
stepped AS (
  SELECT po_distribution_id, revision_num, last_update_date, po_header_id, distribution_num, quantity_ordered, quantity_delivered, quantity_billed, code_combination_id, deliver_to_location_id, destination_type_code, lag(po_header_id) OVER win AS p_po_header_id, lag(distribution_num) OVER win AS p_distribution_num, lag(quantity_ordered) OVER win AS p_quantity_ordered, lag(quantity_delivered) OVER win AS p_quantity_delivered, lag(quantity_billed) OVER win AS p_quantity_billed, lag(code_combination_id) OVER win AS p_code_combination_id, lag(deliver_to_location_id) OVER win AS p_deliver_to_location_id, lag(destination_type_code) OVER win AS p_destination_type_code, row_number() OVER win AS rn
  FROM revised
  WINDOW win AS (PARTITION BY po_distribution_id ORDER BY revision_num ASC NULLS FIRST, last_update_date ASC NULLS FIRST)),
diffs AS (
  SELECT po_distribution_id, revision_num, last_update_date AS ts,
    list_filter([CASE WHEN code_combination_id IS DISTINCT FROM p_code_combination_id THEN {'field': 'CODE_COMBINATION_ID', 'old_value': CAST(p_code_combination_id AS VARCHAR), 'new_value': CAST(code_combination_id AS VARCHAR)} END, CASE WHEN deliver_to_location_id IS DISTINCT FROM p_deliver_to_location_id THEN {'field': 'DELIVER_TO_LOCATION_ID', 'old_value': CAST(p_deliver_to_location_id AS VARCHAR), 'new_value': CAST(deliver_to_location_id AS VARCHAR)} END, CASE WHEN destination_type_code IS DISTINCT FROM p_destination_type_code THEN {'field': 'DESTINATION_TYPE_CODE', 'old_value': CAST(p_destination_type_code AS VARCHAR), 'new_value': CAST(destination_type_code AS VARCHAR)} END, CASE WHEN distribution_num IS DISTINCT FROM p_distribution_num THEN {'field': 'DISTRIBUTION_NUM', 'old_value': CAST(p_distribution_num AS VARCHAR), 'new_value': CAST(distribution_num AS VARCHAR)} END, CASE WHEN po_header_id IS DISTINCT FROM p_po_header_id THEN {'field': 'PO_HEADER_ID', 'old_value': CAST(p_po_header_id AS VARCHAR), 'new_value': CAST(po_header_id AS VARCHAR)} END, CASE WHEN quantity_billed IS DISTINCT FROM p_quantity_billed THEN {'field': 'QUANTITY_BILLED', 'old_value': CAST(p_quantity_billed AS VARCHAR), 'new_value': CAST(quantity_billed AS VARCHAR)} END, CASE WHEN quantity_delivered IS DISTINCT FROM p_quantity_delivered THEN {'field': 'QUANTITY_DELIVERED', 'old_value': CAST(p_quantity_delivered AS VARCHAR), 'new_value': CAST(quantity_delivered AS VARCHAR)} END, CASE WHEN quantity_ordered IS DISTINCT FROM p_quantity_ordered THEN {'field': 'QUANTITY_ORDERED', 'old_value': CAST(p_quantity_ordered AS VARCHAR), 'new_value': CAST(quantity_ordered AS VARCHAR)} END], lambda x: x IS NOT NULL) AS changes
  FROM stepped WHERE rn > 1)
SELECT 'DISTR_' || po_distribution_id AS object_id, 'DISTR_OBJS' AS object_type, ts, c.field AS field, c.old_value AS old_value, c.new_value AS new_value
FROM (SELECT po_distribution_id, ts, unnest(changes) AS c FROM diffs WHERE len(changes) > 0 AND ts IS NOT NULL)
