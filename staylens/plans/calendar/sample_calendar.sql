SELECT listing_id, date, available, price
FROM calendar
WHERE CAST(('0x' || substr(md5('7:' || CAST(listing_id AS VARCHAR) || ':' || strftime(date, '%Y-%m-%d')), 1, 8)) AS UBIGINT) % 10000 < 100
