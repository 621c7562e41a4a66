WITH nights AS (
  SELECT listing_id, date, max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar
  GROUP BY listing_id, date
),
cities AS (
  SELECT id AS listing_id, any_value(city) AS city FROM listings GROUP BY id
)
SELECT c.city, CAST(date_trunc('month', n.date) AS DATE) AS month,
       count(DISTINCT n.listing_id) AS listings,
       count(*) AS known_nights, CAST(sum(n.booked) AS BIGINT) AS booked_nights,
       sum(n.booked) / count(*) AS occupancy
FROM nights AS n JOIN cities AS c ON n.listing_id = c.listing_id
GROUP BY c.city, CAST(date_trunc('month', n.date) AS DATE)
