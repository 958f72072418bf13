WITH fields AS (
  SELECT *, trim(raw_value, ' ') AS text,
    regexp_extract(if(field_name = 'arr_time', replace(text, ':', ''), text),
      '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS whole
  FROM (
    UNPIVOT raw_flights ON COLUMNS(* EXCLUDE (source_file, loaded_at, line_no))
    INTO NAME field_name VALUE raw_value
  )
)
SELECT source_file, loaded_at, line_no, field_name, raw_value,
  CASE
    WHEN text = '' OR field_name = 'cancelled' THEN NULL
    WHEN field_name = 'fl_date' THEN if(
      if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        try_cast(text AS DATE), NULL) IS NULL, 'BAD_DATE', NULL)
    WHEN field_name IN ('op_unique_carrier', 'origin', 'dest', 'cancellation_code')
      THEN if(length(text) > 10, 'TOO_LONG', NULL)
    WHEN field_name LIKE '%city_name' THEN if(length(text) > 100, 'TOO_LONG', NULL)
    WHEN field_name LIKE '%delay' AND upper(text) = 'NA' THEN NULL
    WHEN whole = '' THEN 'BAD_NUMBER'
    WHEN field_name LIKE '%airport_id' THEN if(try_cast(whole AS BIGINT) IS NULL, 'OVERFLOW', NULL)
    WHEN try_cast(whole AS INT) IS NULL THEN 'OVERFLOW'
  END AS error_kind
FROM fields WHERE error_kind IS NOT NULL
