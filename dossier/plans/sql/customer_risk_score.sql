-- Every customer record with its top tier, screened addresses, total balance and score.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM address_data),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok),
listed AS (
  SELECT lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) AS k, max(CASE tier WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END) AS r
  FROM watchlist GROUP BY 1),
hits AS (
  SELECT customerId, count(*) AS n, max(r) AS r FROM chk JOIN listed ON lower(replace(replace(replace(t[4], 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = k
  WHERE valid GROUP BY 1),
recs AS (SELECT customerId, forename, surname, count(*) AS copies FROM customer_data GROUP BY ALL),
totals AS (SELECT customerId, sum(CAST(trim(balance) AS BIGINT)) AS total FROM account_data GROUP BY 1),
facts AS (
  SELECT recs.customerId, forename, surname, r, coalesce(n, 0) AS n, CAST(coalesce(total, 0) * copies AS BIGINT) AS total
  FROM recs LEFT JOIN hits ON recs.customerId = hits.customerId LEFT JOIN totals ON recs.customerId = totals.customerId)
SELECT customerId, forename, surname, CASE r WHEN 3 THEN 'high' WHEN 2 THEN 'medium' WHEN 1 THEN 'low' END AS topTier,
       n AS screenedAddresses, total AS totalBalance,
       CAST(coalesce(r, 0) * 1000000000000000000000000000000000000::HUGEINT + n * 100000000000000000000::HUGEINT
            + total + 9223372036854775808::HUGEINT AS DECIMAL(38, 0)) AS score
FROM facts
