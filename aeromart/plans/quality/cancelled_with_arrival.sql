SELECT * FROM legacy_flights WHERE cancelled = 1 AND arr_time IS NOT NULL
