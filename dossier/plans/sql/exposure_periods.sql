-- Per customer and watch-listed country: the unbroken periods with an address there, from the day of listing on.
WITH tok AS (
  SELECT *, string_split(regexp_replace(address, '(, )+$', ''), ', ') AS t
  FROM (SELECT DISTINCT feed_id, addressId, customerId, address, arrival_time FROM address_feed
        UNION ALL SELECT DISTINCT -1, addressId, customerId, address, TIMESTAMPTZ '1900-01-01 00:00:00+00' FROM address_data)),
chk AS (SELECT * FROM tok WHERE regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL AND len(t) >= 4),
held AS (
  SELECT customerId, lower(replace(replace(replace(t[4], 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) AS k, arrival_time AS s,
         coalesce(lead(arrival_time) OVER (PARTITION BY addressId ORDER BY arrival_time, feed_id), TIMESTAMPTZ '2999-01-01 00:00:00+00') AS e
  FROM chk),
spans AS (
  SELECT customerId, country, greatest(s, CAST(listed_on AS TIMESTAMPTZ)) AS s, e
  FROM held JOIN watchlist ON k = lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's'))
  WHERE customerId IS NOT NULL AND greatest(s, CAST(listed_on AS TIMESTAMPTZ)) < e),
starts AS (  -- starts before which nothing else lasts
  SELECT DISTINCT customerId, country, s FROM spans a
  WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.customerId = a.customerId AND b.country = a.country AND b.s < a.s AND b.e >= a.s)),
ends AS (
  SELECT DISTINCT customerId, country, e FROM spans a
  WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.customerId = a.customerId AND b.country = a.country AND b.s <= a.e AND b.e > a.e))
SELECT customerId, country, s AS exposedFrom, nullif(min(e), TIMESTAMPTZ '2999-01-01 00:00:00+00') AS exposedTo
FROM starts JOIN ends USING (customerId, country) WHERE e > s GROUP BY ALL
