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
v AS (SELECT coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS x FROM data)
SELECT min(x) AS min_value, max(x) AS max_value FROM v
