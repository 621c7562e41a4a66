WITH asked AS (
  SELECT listing_id, count(price) AS priced_nights, avg(price) AS avg_asking_price
  FROM (SELECT listing_id,
               CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
        FROM calendar WHERE available = 't') AS free
  GROUP BY listing_id
)
SELECT l.id, l.price AS list_price, coalesce(priced_nights, 0) AS priced_nights, avg_asking_price,
       avg_asking_price / nullif(l.price, 0) AS price_ratio
FROM (SELECT DISTINCT id,
             CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
      FROM listings) AS l
LEFT JOIN asked ON l.id = asked.listing_id
