SELECT id, reviews_per_month, CAST(reviews_per_month AS FLOAT) AS rate_float
FROM listings
