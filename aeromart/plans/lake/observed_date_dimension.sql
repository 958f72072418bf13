WITH days AS (
  SELECT DISTINCT
    if(regexp_full_match(trim(fl_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
      try_cast(trim(fl_date, ' ') AS DATE), NULL) AS flight_date
  FROM raw_flights
)
SELECT strftime(flight_date, '%Y%m%d')::INT AS date_key, flight_date,
  year(flight_date)::INT AS year_no, quarter(flight_date)::INT AS quarter_no,
  month(flight_date)::INT AS month_no, day(flight_date)::INT AS day_no,
  monthname(flight_date) AS month_name
FROM days WHERE flight_date IS NOT NULL
