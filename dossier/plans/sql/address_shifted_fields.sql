-- Addresses with more than four tokens: token count, fourth token and last token.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM address_data),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok)
SELECT addressId, customerId, address, CAST(len(t) AS INTEGER) AS tokenCount,
       t[4] AS parsedCountry, t[len(t)] AS lastToken
FROM chk WHERE len(t) > 4
