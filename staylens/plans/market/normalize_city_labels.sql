SELECT city, lower(city) AS folded,
       regexp_replace(city, '^\s+|\s+$', '', 'g') AS label,
       regexp_replace(lower(city), '^\s+|\s+$', '', 'g') AS folded_label
FROM (SELECT DISTINCT city FROM listings WHERE city IS NOT NULL) AS c
