SELECT host_id, count(*) AS listings
FROM listings
GROUP BY host_id
HAVING count(*) >= 2
