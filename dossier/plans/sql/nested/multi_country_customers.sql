-- Customer records whose addresses lie in two or more folded countries.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM address_data),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok),
parsed AS (
  SELECT addressId, customerId, address,
         CASE WHEN valid THEN TRY_CAST(t[1] AS INTEGER) END AS number,
         CASE WHEN valid THEN t[2] END AS road,
         CASE WHEN valid THEN t[3] END AS city,
         CASE WHEN valid THEN t[4] END AS country
  FROM chk),
k AS (SELECT customerId, list_sort(list(DISTINCT lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')))) AS countryKeys FROM parsed
      WHERE customerId IS NOT NULL AND country IS NOT NULL GROUP BY customerId),
recs AS (SELECT DISTINCT customerId, forename, surname FROM customer_data)
SELECT r.customerId, r.forename, r.surname, k.countryKeys FROM recs r JOIN k USING (customerId)
WHERE len(k.countryKeys) >= 2
