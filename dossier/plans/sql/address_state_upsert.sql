-- The address table after applying every valid address message: per address the
-- latest message by arrival time (ties: larger feed_id) sets customer and text.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM (SELECT DISTINCT * FROM address_feed)),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok),
w AS (SELECT * FROM chk WHERE valid
      QUALIFY row_number() OVER (PARTITION BY addressId ORDER BY arrival_time DESC, feed_id DESC) = 1),
init AS (SELECT DISTINCT addressId, customerId, address FROM address_data)
SELECT addressId, customerId, address FROM init WHERE addressId NOT IN (SELECT addressId FROM w)
UNION ALL
SELECT addressId, customerId, address FROM w
