SELECT listing_id, date, available, price
FROM calendar
WHERE available = 'f'
