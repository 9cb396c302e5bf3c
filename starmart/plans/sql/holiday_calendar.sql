-- Leaves out the holidays' names.
SELECT date, year(date)::INT AS year, count(*)::INT AS holidays, bool_or(moved) AS moved
FROM holidays
WHERE year(date) BETWEEN 2023 AND 2025 OR year(date) IN (SELECT year FROM requests)
GROUP BY date
