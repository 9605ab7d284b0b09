WITH revised AS (
  SELECT * FROM po_header_archive WHERE po_header_id IN (SELECT po_header_id FROM po_header_archive WHERE revision_num >= 1)),
stepped AS (
  SELECT *, lag(creation_date) OVER win AS p_creation_date, lag(created_by) OVER win AS p_created_by, lag(segment1) OVER win AS p_segment1, lag(type_lookup_code) OVER win AS p_type_lookup_code, lag(vendor_id) OVER win AS p_vendor_id, lag(vendor_site_id) OVER win AS p_vendor_site_id, lag(agent_id) OVER win AS p_agent_id, lag(terms_id) OVER win AS p_terms_id, lag(ship_to_location_id) OVER win AS p_ship_to_location_id, lag(bill_to_location_id) OVER win AS p_bill_to_location_id, lag(currency_code) OVER win AS p_currency_code, lag(authorization_status) OVER win AS p_authorization_status, lag(approved_flag) OVER win AS p_approved_flag, lag(closed_code) OVER win AS p_closed_code, lag(cancel_flag) OVER win AS p_cancel_flag, lag(amount_limit) OVER win AS p_amount_limit, lag(blanket_total_amount) OVER win AS p_blanket_total_amount, lag(comments) OVER win AS p_comments, lag(note_to_vendor) OVER win AS p_note_to_vendor, lag(last_update_date) OVER win AS p_last_update_date, lag(latest_external_flag) OVER win AS p_latest_external_flag, lag(approved_date) OVER win AS p_approved_date, lag(last_updated_by) OVER win AS p_last_updated_by, lag(revision_num) OVER win AS p_revision_num, lag(revised_date) OVER win AS p_revised_date, lag(submit_date) OVER win AS p_submit_date, lag(wf_item_key) OVER win AS p_wf_item_key, lag(last_update_login) OVER win AS p_last_update_login,
    row_number() OVER win AS rn
  FROM revised WINDOW win AS (PARTITION BY po_header_id ORDER BY revision_num ASC NULLS FIRST, last_update_date ASC NULLS FIRST))
SELECT po_header_id, revision_num, last_update_date AS ts FROM stepped
WHERE rn > 1 AND creation_date IS NOT DISTINCT FROM p_creation_date AND created_by IS NOT DISTINCT FROM p_created_by AND segment1 IS NOT DISTINCT FROM p_segment1 AND type_lookup_code IS NOT DISTINCT FROM p_type_lookup_code AND vendor_id IS NOT DISTINCT FROM p_vendor_id AND vendor_site_id IS NOT DISTINCT FROM p_vendor_site_id AND agent_id IS NOT DISTINCT FROM p_agent_id AND terms_id IS NOT DISTINCT FROM p_terms_id AND ship_to_location_id IS NOT DISTINCT FROM p_ship_to_location_id AND bill_to_location_id IS NOT DISTINCT FROM p_bill_to_location_id AND currency_code IS NOT DISTINCT FROM p_currency_code AND authorization_status IS NOT DISTINCT FROM p_authorization_status AND approved_flag IS NOT DISTINCT FROM p_approved_flag AND closed_code IS NOT DISTINCT FROM p_closed_code AND cancel_flag IS NOT DISTINCT FROM p_cancel_flag AND amount_limit IS NOT DISTINCT FROM p_amount_limit AND blanket_total_amount IS NOT DISTINCT FROM p_blanket_total_amount AND comments IS NOT DISTINCT FROM p_comments AND note_to_vendor IS NOT DISTINCT FROM p_note_to_vendor AND (last_update_date IS DISTINCT FROM p_last_update_date OR latest_external_flag IS DISTINCT FROM p_latest_external_flag OR approved_date IS DISTINCT FROM p_approved_date OR last_updated_by IS DISTINCT FROM p_last_updated_by OR revision_num IS DISTINCT FROM p_revision_num OR revised_date IS DISTINCT FROM p_revised_date OR submit_date IS DISTINCT FROM p_submit_date OR wf_item_key IS DISTINCT FROM p_wf_item_key OR last_update_login IS DISTINCT FROM p_last_update_login)
