SELECT listing_id, count(DISTINCT date) AS booked_nights
FROM calendar
WHERE available = 'f'
GROUP BY listing_id
