-- Leaves out the holidays' names.
SELECT date, year, month, day(date)::INT AS day, (isodow(date) - 1)::INT AS weekday,
    quarter(date)::INT AS quarter, dayofyear(date)::INT AS day_of_year, day(last_day(date))::INT AS day_of_month,
    monthname(date) AS month_str, dayname(date) AS day_str, strftime(date, '%d/%m/%Y') AS date_str,
    is_holiday AS "is_Holiday", weekend,
    (SELECT count(*) FROM services s WHERE s.date = c.date) AS services,
    (SELECT count(*) FROM incidents i WHERE i.date = c.date) AS incidents
FROM calendar c
