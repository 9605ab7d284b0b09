WITH vendors AS (
  SELECT po_header_id, list_sort(list_distinct(list('VENDOR_' || vendor_id))) AS vendor_objs
  FROM po_headers WHERE vendor_id IS NOT NULL AND po_header_id IS NOT NULL GROUP BY po_header_id)
SELECT po_header_id, vendor_objs FROM vendors
