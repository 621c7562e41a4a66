WITH nights AS (
  SELECT listing_id, date, max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar
  GROUP BY listing_id, date
)
SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS known_nights, CAST(sum(booked) AS BIGINT) AS booked_nights,
       sum(booked) / count(*) AS occupancy
FROM nights
GROUP BY listing_id, CAST(date_trunc('month', date) AS DATE)
