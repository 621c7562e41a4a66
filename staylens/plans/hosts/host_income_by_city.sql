WITH booked AS (
  SELECT listing_id, count(*) AS booked_nights
  FROM calendar
  WHERE available = 'f'
  GROUP BY listing_id
),
priced AS (
  SELECT *,
         CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(p AS DOUBLE) END AS parsed_price
  FROM (SELECT *,
               regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p
        FROM listings) AS t
),
income AS (
  SELECT l.id, l.host_id, l.city, b.booked_nights, l.parsed_price AS price,
         b.booked_nights * l.parsed_price AS income
  FROM priced AS l JOIN booked AS b ON l.id = b.listing_id
)
SELECT city, host_id, sum(income) AS income FROM income GROUP BY city, host_id
