WITH RECURSIVE edges AS (
  SELECT DISTINCT po_header_id AS a, from_header_id AS b FROM po_lines WHERE from_header_id IS NOT NULL),
paths AS (
  SELECT a, b, 1 AS n, [a, b] AS seen FROM edges WHERE a <> b
  UNION ALL
  SELECT p.a, e.b, p.n + 1, list_append(p.seen, e.b) FROM paths p JOIN edges e ON e.a = p.b WHERE NOT list_contains(p.seen, e.b))
SELECT a AS po_header_id, b AS origin_header_id, CAST(min(n) AS BIGINT) AS links FROM paths GROUP BY a, b
