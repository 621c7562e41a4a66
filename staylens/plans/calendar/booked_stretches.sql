WITH nights AS (SELECT DISTINCT listing_id, date FROM calendar WHERE available = 'f'),
numbered AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS run
  FROM nights
)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights
FROM numbered GROUP BY listing_id, run
