-- Addresses and distinct customer ids per parsed (country, city).
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM address_data),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok)
SELECT CASE WHEN valid THEN t[4] END AS country, CASE WHEN valid THEN t[3] END AS city,
       count(*) AS addresses, count(DISTINCT customerId) AS customers
FROM chk GROUP BY 1, 2
