SELECT city, count(reviews_per_month) AS rated_listings,
       avg(reviews_per_month) AS avg_reviews_per_month
FROM listings
GROUP BY city
