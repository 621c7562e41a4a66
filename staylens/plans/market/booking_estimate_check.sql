WITH nights AS (
  SELECT listing_id, count(DISTINCT date) FILTER (available = 'f') AS booked
  FROM calendar GROUP BY listing_id
)
SELECT city, count(*) AS listings, sum(reviews_per_month * 12 * 3 / 0.7) AS estimated_nights,
       CAST(sum(booked) AS BIGINT) AS calendar_nights,
       sum(reviews_per_month * 12 * 3 / 0.7) / nullif(sum(booked), 0) AS ratio
FROM (SELECT DISTINCT id, city, reviews_per_month FROM listings) AS l
JOIN nights ON l.id = nights.listing_id
WHERE reviews_per_month IS NOT NULL
GROUP BY city
