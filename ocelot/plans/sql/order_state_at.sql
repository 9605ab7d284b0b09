WITH revisions AS (
  SELECT *, last_value(last_update_date IGNORE NULLS) OVER (PARTITION BY po_header_id ORDER BY revision_num) AS since
  FROM (SELECT DISTINCT * FROM po_header_archive)),
in_effect AS (
  SELECT *, row_number() OVER (PARTITION BY po_header_id ORDER BY revision_num DESC) AS n
  FROM revisions WHERE since IS NULL OR since <= TIMESTAMP '2023-01-01 00:00:00')
SELECT po_header_id, revision_num, creation_date, created_by, segment1, type_lookup_code, vendor_id, vendor_site_id,
  agent_id, terms_id, ship_to_location_id, bill_to_location_id, currency_code, authorization_status, approved_flag,
  closed_code, cancel_flag, amount_limit, blanket_total_amount, comments, note_to_vendor
FROM in_effect WHERE n = 1
