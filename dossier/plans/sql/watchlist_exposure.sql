-- Per watch-listed country: distinct customer records linked to it by an address,
-- their accounts (once per copy of the record) and their exact total balance.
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
acc AS (SELECT customerId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data),
recs AS (SELECT customerId, forename, surname, count(*) AS k FROM customer_data WHERE customerId IS NOT NULL GROUP BY ALL),
per AS (SELECT customerId, count(*) AS n, sum(balance) AS total FROM acc GROUP BY customerId),
wl AS (SELECT country AS wc, tier, lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) AS wkey FROM watchlist),
links AS (SELECT DISTINCT p.customerId, wl.wc FROM parsed p JOIN wl
          ON lower(replace(replace(replace(p.country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = wl.wkey),
n AS (SELECT l.wc, count(*) AS d, sum(coalesce(per.n, 0) * r.k) AS a, sum(coalesce(per.total, 0) * r.k) AS t
      FROM links l JOIN recs r USING (customerId) LEFT JOIN per USING (customerId) GROUP BY l.wc)
SELECT w.country, w.tier, CAST(coalesce(n.d, 0) AS BIGINT) AS linkedDocuments,
       CAST(coalesce(n.a, 0) AS BIGINT) AS accounts, CAST(coalesce(n.t, 0) AS DECIMAL(38,0)) AS totalBalance
FROM watchlist w LEFT JOIN n ON n.wc = w.country
