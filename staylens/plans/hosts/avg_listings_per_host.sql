SELECT count(*) AS hosts, CAST(sum(n) AS DOUBLE) / count(*) AS avg_listings
FROM (SELECT host_id, count(*) AS n FROM listings GROUP BY host_id) AS h
