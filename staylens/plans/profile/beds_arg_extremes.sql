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
v AS (SELECT file_name, line_no, coalesce(f[list_position(names, 'beds')], '') AS t, coalesce(CASE WHEN regexp_full_match(regexp_replace(coalesce(f[list_position(names, 'beds')], ''), '[^0-9.^]', '', 'g'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
                   THEN CAST(regexp_replace(coalesce(f[list_position(names, 'beds')], ''), '[^0-9.^]', '', 'g') AS DOUBLE) END, 0) AS b FROM data)
SELECT (SELECT t FROM v ORDER BY b DESC, file_name, line_no LIMIT 1) AS max_beds_text,
       (SELECT min(b) FROM v) AS min_beds
