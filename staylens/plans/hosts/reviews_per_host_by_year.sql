SELECT l.host_id, CAST(year(r.date) AS INTEGER) AS year,
       count(*) AS reviews, count(DISTINCT r.reviewer_id) AS guests
FROM (SELECT id, any_value(listing_id) AS listing_id, any_value(date) AS date,
             any_value(reviewer_id) AS reviewer_id FROM reviews GROUP BY id) AS r
JOIN (SELECT DISTINCT id, host_id FROM listings) AS l ON r.listing_id = l.id
GROUP BY ALL
