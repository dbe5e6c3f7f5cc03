-- Per watch-listed country: distinct customer records linked to it by an address.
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
         CASE WHEN valid THEN t[4] END AS country,
         valid
  FROM chk),
recs AS (SELECT DISTINCT customerId, forename, surname FROM customer_data),
wl AS (SELECT country AS wc, tier, lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) AS wkey FROM watchlist),
links AS (SELECT DISTINCT p.customerId, wl.wc FROM parsed p JOIN wl ON lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = wl.wkey),
n AS (SELECT links.wc, count(*) AS c FROM links JOIN recs USING (customerId) GROUP BY links.wc)
SELECT w.country, w.tier, CAST(coalesce(n.c, 0) AS BIGINT) AS linkedDocuments
FROM watchlist w LEFT JOIN n ON n.wc = w.country
