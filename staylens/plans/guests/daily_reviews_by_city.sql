WITH priced AS (
  SELECT id, city,
         CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(p AS DOUBLE) END AS parsed_price
  FROM (SELECT *,
               regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p
        FROM listings) AS t
),
joined AS (
  SELECT r.id AS review_id, r.listing_id, r.reviewer_id, r.reviewer_name, r.date,
         l.city, l.parsed_price AS price
  FROM reviews AS r JOIN priced AS l ON r.listing_id = l.id
),
counts AS (
  SELECT city, reviewer_id, reviewer_name, count(*) AS num_reviews
  FROM joined
  GROUP BY city, reviewer_id, reviewer_name
),
spend AS (
  SELECT reviewer_id, reviewer_name, sum(3 * price) AS amount_spent
  FROM joined
  GROUP BY reviewer_id, reviewer_name
)
SELECT city, date, count(*) AS reviews, count(DISTINCT reviewer_id) AS guests
FROM joined
GROUP BY city, date
