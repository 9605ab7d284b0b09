SELECT table_name, column_name, CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'VARCHAR' THEN 'string'
  WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type, CAST(position AS BIGINT) AS position
FROM (SELECT 'po_header_archive' AS table_name, column_name, column_type AS data_type, row_number() OVER () AS position FROM (DESCRIBE po_header_archive)
      UNION ALL
      SELECT 'po_distribution_archive', column_name, column_type, row_number() OVER () FROM (DESCRIBE po_distribution_archive))
