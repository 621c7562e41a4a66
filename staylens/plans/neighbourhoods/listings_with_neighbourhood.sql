SELECT l.id, l.amenities, n.neighbourhood
FROM listings AS l JOIN neighbourhoods AS n ON l.id = n.id
