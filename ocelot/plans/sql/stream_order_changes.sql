SELECT * FROM ({header_revision_diffs})
