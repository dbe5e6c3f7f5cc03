-- The 100 customer ids with the highest total balance, ties by id.
WITH acc AS (SELECT customerId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data),
per AS (SELECT customerId, count(*) AS n, sum(balance) AS total FROM acc GROUP BY customerId),
ids AS (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL),
s AS (SELECT ids.customerId, CAST(coalesce(total, 0) AS BIGINT) AS totalBalance,
             CAST(coalesce(n, 0) AS BIGINT) AS numberAccounts
      FROM ids LEFT JOIN per USING (customerId))
SELECT CAST(row_number() OVER (ORDER BY totalBalance DESC, customerId) AS INTEGER) AS rank,
       customerId, totalBalance, numberAccounts
FROM s ORDER BY totalBalance DESC, customerId LIMIT 100
