-- Known customers above 99% of the customers with an address in the same country, by total balance.
WITH homes AS (
  SELECT DISTINCT customerId, lower(replace(replace(replace(t[4], 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) AS countryKey
  FROM (SELECT customerId, string_split(regexp_replace(address, '(, )+$', ''), ', ') AS t FROM address_data)),
totals AS (
  SELECT c.customerId, CAST(coalesce(sum(a.b), 0) AS BIGINT) AS totalBalance
  FROM (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL) c
  LEFT JOIN (SELECT customerId, CAST(trim(balance) AS BIGINT) AS b FROM account_data) a USING (customerId) GROUP BY ALL),
placed AS (
  SELECT countryKey, customerId, totalBalance, count(*) OVER (PARTITION BY countryKey) AS peers,
         rank() OVER (PARTITION BY countryKey ORDER BY totalBalance) - 1 AS smaller
  FROM homes JOIN totals USING (customerId))
SELECT * FROM placed WHERE 100 * smaller >= 99 * peers
