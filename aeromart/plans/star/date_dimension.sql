WITH calendar AS (
  SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
)
SELECT date_key, day AS date_value, year(day)::INT AS year_no, quarter(day)::INT AS quarter_no,
  month(day)::INT AS month_no, monthname(day) AS month_name, day(day)::INT AS day_no,
  (dayofweek(day) + 1)::INT AS day_of_week, dayname(day) AS day_name,
  isodow(day) >= 6 AS is_weekend, false AS is_holiday,
  (year(day) + if(month(day) >= 7, 1, 0))::INT AS fiscal_year,
  ((quarter(day) + 1) % 4 + 1)::INT AS fiscal_quarter,
  (SELECT count(*) FROM staging_flights WHERE flight_date = day) AS flights
FROM calendar
