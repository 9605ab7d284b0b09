SELECT * FROM po_header_archive WHERE po_header_id IN (SELECT po_header_id FROM po_header_archive WHERE revision_num >= 1)
