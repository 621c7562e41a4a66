SELECT count(*) AS hosts, count(*) FILTER (WHERE n >= 2) AS multi_hosts,
       100.0 * count(*) FILTER (WHERE n >= 2) / count(*) AS pct
FROM (SELECT host_id, count(*) AS n FROM listings GROUP BY host_id) AS h
