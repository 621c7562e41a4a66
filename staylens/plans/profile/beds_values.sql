WITH headers AS (
  SELECT file_name, value AS header, string_split(value, chr(9)) AS names
  FROM listing_lines
  WHERE line_no = 1
),
data AS (
  SELECT l.line_id, l.file_name, l.line_no, l.value, h.names, string_split(l.value, chr(9)) AS f
  FROM listing_lines AS l JOIN headers AS h ON l.file_name = h.file_name
  WHERE l.value <> h.header
)
SELECT value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS label
FROM (SELECT DISTINCT coalesce(f[list_position(names, 'beds')], '') AS value FROM data) AS v
