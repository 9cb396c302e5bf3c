SELECT (isodow(date) - 1)::INT AS weekday, dayname(min(date)) AS day_str, count(*) AS services,
    row_number() OVER (ORDER BY count(*) DESC, weekday) AS position
FROM services GROUP BY weekday
