WITH years AS (SELECT DISTINCT reviewer_id, year(date) AS year FROM reviews),
cohorts AS (SELECT reviewer_id, min(year) AS cohort_year FROM years GROUP BY reviewer_id)
SELECT CAST(c.cohort_year AS INTEGER) AS cohort_year, CAST(y.year AS INTEGER) AS year,
       count(*) AS guests,
       count(*) / (SELECT count(*) FROM cohorts AS s WHERE s.cohort_year = c.cohort_year) AS share
FROM years AS y JOIN cohorts AS c USING (reviewer_id)
GROUP BY c.cohort_year, y.year
