SELECT * FROM legacy_flights
QUALIFY flight_id IS NULL OR fact_flight_id = max(fact_flight_id) OVER (PARTITION BY flight_id)
