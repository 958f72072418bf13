SELECT DISTINCT upper(trim(op_unique_carrier, ' ')) AS carrier_code, NULL::VARCHAR AS carrier_name
FROM raw_flights WHERE op_unique_carrier IS NOT NULL
