WITH po_action_history AS (SELECT * REPLACE (nullif(object_type_code, '') AS object_type_code, nullif(action_code, '') AS action_code) FROM po_action_history),
po_header_archive AS (SELECT * REPLACE (
  nullif(segment1, '') AS segment1, nullif(type_lookup_code, '') AS type_lookup_code, nullif(currency_code, '') AS currency_code,
  nullif(authorization_status, '') AS authorization_status, nullif(approved_flag, '') AS approved_flag, nullif(closed_code, '') AS closed_code,
  nullif(cancel_flag, '') AS cancel_flag, nullif(comments, '') AS comments, nullif(note_to_vendor, '') AS note_to_vendor) FROM po_header_archive),
ap_holds AS (SELECT * REPLACE (nullif(release_lookup_code, '') AS release_lookup_code) FROM ap_holds),
ap_approvals AS (SELECT * REPLACE (nullif(response, '') AS response) FROM ap_approvals),
ap_payments AS (SELECT * REPLACE (nullif(transaction_type, '') AS transaction_type) FROM ap_payments)
SELECT * FROM ({log_events})
