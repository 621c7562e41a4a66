SELECT n.neighbourhood, count(DISTINCT l.amenities) AS amenity_sets
FROM listings AS l JOIN neighbourhoods AS n ON l.id = n.id
GROUP BY n.neighbourhood
