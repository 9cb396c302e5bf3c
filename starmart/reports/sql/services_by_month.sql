SELECT month, monthname(min(date)) AS month_str, count(*) AS services,
    row_number() OVER (ORDER BY count(*) DESC, month) AS position
FROM services GROUP BY month
