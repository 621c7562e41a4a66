WITH priced AS (
  SELECT *,
         CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(p AS DOUBLE) END AS parsed_price,
         reviews_per_month * 12 * 3 / 0.7 AS est_nights
  FROM (SELECT *,
               regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p
        FROM listings) AS t
)
SELECT count(parsed_price) AS priced_listings, avg(parsed_price) AS avg_price
FROM priced
