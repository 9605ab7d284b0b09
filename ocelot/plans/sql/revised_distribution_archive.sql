SELECT * FROM po_distribution_archive WHERE po_distribution_id IN (SELECT po_distribution_id FROM po_distribution_archive WHERE revision_num >= 1)
