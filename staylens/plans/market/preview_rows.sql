SELECT id, name, city, price
FROM listings
ORDER BY id
LIMIT 20
