SELECT po_distribution_id, arg_min(po_header_id, (creation_date IS NULL, creation_date, po_header_id)) AS po_header_id
FROM po_distributions WHERE po_header_id IS NOT NULL AND po_distribution_id IS NOT NULL GROUP BY po_distribution_id
