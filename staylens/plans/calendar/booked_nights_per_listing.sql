SELECT listing_id, count(*) AS booked_nights
FROM calendar
WHERE available = 'f'
GROUP BY listing_id
