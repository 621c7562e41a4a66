WITH texts AS (
  SELECT price AS text FROM listings
  UNION SELECT weekly_price FROM listings
  UNION SELECT cleaning_fee FROM listings
  UNION SELECT price FROM calendar
),
stripped AS (
  SELECT text, regexp_replace(replace(replace(text, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p
  FROM texts
  WHERE text IS NOT NULL
)
SELECT text,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(p AS DOUBLE) END AS value
FROM stripped
