WITH headers AS (
  SELECT file_name, value AS header, string_split(value, chr(9)) AS names
  FROM listing_lines
  WHERE line_no = 1
),
data AS (
  SELECT l.line_id, l.file_name, l.line_no, l.value, h.names, string_split(l.value, chr(9)) AS f
  FROM listing_lines AS l JOIN headers AS h ON l.file_name = h.file_name
  WHERE l.value <> h.header
),
catalog AS (
  SELECT CAST(pos - 1 AS INTEGER) AS position, names[pos] AS column_name
  FROM (SELECT names FROM headers ORDER BY file_name LIMIT 1) AS h,
       range(1, 1 + len(h.names)) AS r(pos)
)
SELECT position, column_name FROM catalog
