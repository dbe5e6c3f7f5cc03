-- Per customer id of address_data: its parsed addresses, sorted.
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
SELECT customerId, list(struct_pack(addressId := addressId, customerId := customerId, address := address,
                                    number := number, road := road, city := city, country := country)
                       ORDER BY addressId, customerId, address, number, road, city, country) AS address
FROM parsed WHERE customerId IS NOT NULL GROUP BY customerId
