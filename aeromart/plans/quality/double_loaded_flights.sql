SELECT flight_id, count(*) AS copies
FROM legacy_flights WHERE flight_id IS NOT NULL GROUP BY ALL HAVING copies > 1
