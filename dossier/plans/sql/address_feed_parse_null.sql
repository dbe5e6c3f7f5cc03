-- Address-change messages parsed; malformed ones keep four NULL fields.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM address_feed),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok)
SELECT feed_id, addressId, customerId, address,
       CASE WHEN valid THEN TRY_CAST(t[1] AS INTEGER) END AS number,
       CASE WHEN valid THEN t[2] END AS road,
       CASE WHEN valid THEN t[3] END AS city,
       CASE WHEN valid THEN t[4] END AS country,
       valid
FROM chk
