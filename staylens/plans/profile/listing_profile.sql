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
),
pairs AS (
  SELECT DISTINCT c.position, coalesce(d.f[c.position + 1], '') AS value
  FROM data AS d, catalog AS c
)
SELECT 'data_lines' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS DOUBLE) AS value FROM data
UNION ALL
SELECT 'columns', NULL, CAST(count(*) AS DOUBLE) FROM catalog
UNION ALL
SELECT 'distinct', c.column_name, CAST(count(p.position) AS DOUBLE)
FROM catalog AS c LEFT JOIN pairs AS p ON c.position = p.position
GROUP BY c.position, c.column_name
UNION ALL
SELECT 'min', 'beds', min(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'max', 'beds', max(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'mean', 'beds', avg(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'beds')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'min', 'price', min(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'max', 'price', max(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'mean', 'price', avg(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'price')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'min', 'minimum_nights', min(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'max', 'minimum_nights', max(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'mean', 'minimum_nights', avg(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'minimum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'min', 'maximum_nights', min(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'max', 'maximum_nights', max(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
UNION ALL
SELECT 'mean', 'maximum_nights', avg(coalesce(CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN CAST(regexp_replace(replace(replace(coalesce(f[list_position(names, 'maximum_nights')], ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0)) FROM data
