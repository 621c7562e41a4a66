WITH headers AS (
  SELECT file_name, string_split(value, chr(9)) AS names FROM listing_lines WHERE line_no = 1
),
catalog AS (
  SELECT CAST(pos - 1 AS INTEGER) AS position, names[pos] AS column_name
  FROM (SELECT names FROM headers ORDER BY file_name LIMIT 1) AS h, range(1, 12) AS r(pos)
  WHERE pos <= len(h.names)
)
SELECT c.position, c.column_name, (SELECT count(*) FROM listing_lines) AS lines,
       (SELECT count(DISTINCT coalesce(string_split(value, chr(9))[c.position + 1], ''))
        FROM listing_lines) AS distinct_values
FROM catalog AS c
