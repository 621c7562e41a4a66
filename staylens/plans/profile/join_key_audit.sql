SELECT 'calendar' AS table_name, (SELECT count(*) FROM calendar) AS total_rows,
       (SELECT count(DISTINCT listing_id) FROM calendar) AS listing_ids,
       (SELECT count(*) FROM calendar WHERE listing_id NOT IN (SELECT id FROM listings)) AS orphan_rows,
       (SELECT count(DISTINCT listing_id) FROM calendar WHERE listing_id NOT IN (SELECT id FROM listings)) AS orphan_ids,
       (SELECT count(*) FROM calendar AS t JOIN listings AS l ON t.listing_id = l.id) AS joined_rows,
       (SELECT count(DISTINCT id) FROM listings WHERE id NOT IN (SELECT listing_id FROM calendar)) AS unused_listings
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS total_rows,
       (SELECT count(DISTINCT listing_id) FROM reviews) AS listing_ids,
       (SELECT count(*) FROM reviews WHERE listing_id NOT IN (SELECT id FROM listings)) AS orphan_rows,
       (SELECT count(DISTINCT listing_id) FROM reviews WHERE listing_id NOT IN (SELECT id FROM listings)) AS orphan_ids,
       (SELECT count(*) FROM reviews AS t JOIN listings AS l ON t.listing_id = l.id) AS joined_rows,
       (SELECT count(DISTINCT id) FROM listings WHERE id NOT IN (SELECT listing_id FROM reviews)) AS unused_listings
UNION ALL
SELECT 'neighbourhoods' AS table_name, (SELECT count(*) FROM neighbourhoods) AS total_rows,
       (SELECT count(DISTINCT id) FROM neighbourhoods) AS listing_ids,
       (SELECT count(*) FROM neighbourhoods WHERE id NOT IN (SELECT id FROM listings)) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM neighbourhoods WHERE id NOT IN (SELECT id FROM listings)) AS orphan_ids,
       (SELECT count(*) FROM neighbourhoods AS t JOIN listings AS l ON t.id = l.id) AS joined_rows,
       (SELECT count(DISTINCT id) FROM listings WHERE id NOT IN (SELECT id FROM neighbourhoods)) AS unused_listings
