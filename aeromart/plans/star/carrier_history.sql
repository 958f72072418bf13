WITH statements AS (
  SELECT NULL::BIGINT AS update_id, upper(trim(c.carrier_code, ' ')) AS carrier_code,
    carrier_name, carrier_type, country, TIMESTAMP '2020-01-01' AS effective_at
  FROM carriers c
  QUALIFY c.carrier_code = min(c.carrier_code) OVER (PARTITION BY upper(trim(c.carrier_code, ' ')))
  UNION ALL
  SELECT update_id, upper(trim(carrier_code, ' ')), carrier_name, carrier_type, country,
    effective_at
  FROM carrier_updates WHERE trim(carrier_code, ' ') <> ''
), counted AS (
  SELECT *, [carrier_name, carrier_type, country] AS attributes FROM statements
  QUALIFY row_number() OVER (
    PARTITION BY carrier_code, effective_at ORDER BY update_id DESC NULLS LAST) = 1
), openers AS (
  SELECT * FROM counted
  QUALIFY attributes IS DISTINCT FROM
    lag(attributes) OVER (PARTITION BY carrier_code ORDER BY effective_at)
)
SELECT carrier_code, effective_at AS valid_from,
  lead(effective_at) OVER (PARTITION BY carrier_code ORDER BY effective_at) AS valid_to,
  valid_to IS NULL AS is_current, carrier_name, carrier_type, country,
  sha256(carrier_code) AS carrier_hk,
  sha256(concat_ws('|', carrier_code, carrier_name, carrier_type, country)) AS record_hash
FROM openers
