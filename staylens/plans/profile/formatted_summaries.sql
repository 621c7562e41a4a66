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
SELECT 'price' AS column_name,
       '$' || printf('%.2f', min(x)) AS min_text,
       '$' || printf('%.2f', max(x)) AS max_text,
       '$' || printf('%.2f', avg(x)) AS mean_text
FROM (SELECT coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS x FROM data) AS v
UNION ALL
SELECT 'minimum_nights' AS column_name,
       printf('%.2f', min(x)) AS min_text,
       printf('%.2f', max(x)) AS max_text,
       printf('%.2f', avg(x)) AS mean_text
FROM (SELECT coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS x FROM data) AS v
UNION ALL
SELECT 'maximum_nights' AS column_name,
       printf('%.2f', min(x)) AS min_text,
       printf('%.2f', max(x)) AS max_text,
       printf('%.2f', avg(x)) AS mean_text
FROM (SELECT coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0) AS x FROM data) AS v
