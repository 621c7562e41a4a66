WITH priced AS (
  SELECT city,
         CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(p AS DOUBLE) END AS parsed_price
  FROM (SELECT *,
               regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p
        FROM listings) AS t
),
by_city AS (
  SELECT city, count(parsed_price) AS priced_listings, avg(parsed_price) AS avg_price
  FROM priced
  GROUP BY city
)
SELECT * FROM by_city
UNION ALL
SELECT * FROM by_city
