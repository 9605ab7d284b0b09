WITH invoiced AS (
  SELECT DISTINCT line.po_header_id AS po_header_id FROM (SELECT unnest(lines) AS line FROM ap_invoices)
  WHERE line.po_header_id IS NOT NULL)
SELECT * FROM po_action_history WHERE object_id IN (SELECT po_header_id FROM invoiced)
