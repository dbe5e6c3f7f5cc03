-- One alert per address message whose parsed country is on the watchlist.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM (SELECT DISTINCT * FROM address_feed)),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok),
ok AS (SELECT feed_id, addressId, customerId, t[4] AS country, arrival_time FROM chk WHERE valid),
wl AS (SELECT country AS watchCountry, tier,
              lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) AS k FROM watchlist)
SELECT ok.feed_id, ok.addressId, ok.customerId, ok.country, wl.watchCountry, wl.tier, ok.arrival_time
FROM ok JOIN wl ON lower(replace(replace(replace(ok.country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = wl.k
