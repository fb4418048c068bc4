SELECT date, strftime(date, '%Y%m%d')::INT AS date_key, year(date)::INT AS year,
       'Q' || quarter(date) AS quarter, month(date)::INT AS month, monthname(date) AS month_name,
       strftime(date, '%Y-%m') AS year_month, day(date)::INT AS day, dayname(date) AS day_name,
       weekofyear(date)::INT AS week_of_year, isodow(date) >= 6 AS is_weekend
FROM calendar
