WITH placed AS (
  SELECT DISTINCT id, latitude, longitude, room_type, accommodates FROM listings
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
),
pairs AS (
  SELECT a.id, b.id AS alternative_id,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
  FROM placed AS a JOIN placed AS b
    ON a.id <> b.id AND a.room_type = b.room_type AND b.accommodates >= a.accommodates
)
SELECT id, CAST(rn AS INTEGER) AS rank, alternative_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, alternative_id) AS rn
      FROM pairs WHERE distance_km <= 5) AS ranked
WHERE rn <= 3
