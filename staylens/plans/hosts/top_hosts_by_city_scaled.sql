WITH nights AS (
  SELECT listing_id, count(*) AS booked, count(*) FILTER (CAST(('0x' || substr(md5(
           '7:' || CAST(listing_id AS VARCHAR) || ':' || strftime(date, '%Y-%m-%d')), 1, 8)) AS UBIGINT)
         % 10000 < 100) AS sampled
  FROM calendar WHERE available = 'f' GROUP BY listing_id
),
earned AS (
  SELECT city, host_id, booked, sampled,
         CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
  FROM listings AS l JOIN nights ON l.id = nights.listing_id
),
ranked AS (
  SELECT city, host_id, 100 * sum(sampled * price) FILTER (sampled > 0) AS scaled_income,
         sum(booked * price) AS full_income, max(sampled) > 0 AS seen
  FROM earned GROUP BY city, host_id
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY full_income DESC NULLS LAST, host_id) AS full_rank,
         CASE WHEN seen THEN row_number() OVER (
           PARTITION BY city, seen ORDER BY scaled_income DESC NULLS LAST, host_id) END AS scaled_rank
  FROM ranked
)
SELECT city, host_id, scaled_income, CAST(scaled_rank AS INTEGER) AS scaled_rank, full_income,
       CAST(full_rank AS INTEGER) AS full_rank
FROM placed WHERE full_rank <= 3 OR scaled_rank <= 3
