WITH priced AS (
  SELECT id, amenities, price FROM (
    SELECT DISTINCT id, amenities,
           CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM listings) AS parsed
  WHERE price IS NOT NULL AND amenities IS NOT NULL
),
items AS (
  SELECT DISTINCT id, price, trim(replace(item, '"', '')) AS amenity
  FROM (SELECT id, price, unnest(regexp_extract_all(
          regexp_replace(amenities, '^\{|\}$', '', 'g'), '([^",]|"[^"]*"|")+')) AS item
        FROM priced) AS split
),
named AS (SELECT * FROM items WHERE amenity <> '' AND NOT starts_with(amenity, 'missing label'))
SELECT a.amenity, count(*) FILTER (h.id IS NOT NULL) AS listings_with,
       avg(p.price) FILTER (h.id IS NOT NULL) AS avg_price_with,
       count(*) FILTER (h.id IS NULL) AS listings_without,
       avg(p.price) FILTER (h.id IS NULL) AS avg_price_without
FROM (SELECT DISTINCT amenity FROM named) AS a CROSS JOIN priced AS p
LEFT JOIN named AS h ON h.id = p.id AND h.amenity = a.amenity
GROUP BY a.amenity
