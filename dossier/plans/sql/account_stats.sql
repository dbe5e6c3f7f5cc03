-- Per distinct non-NULL customer id: account count, exact total and average.
WITH acc AS (SELECT customerId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data),
per AS (SELECT customerId, count(*) AS n, sum(balance) AS total FROM acc
        WHERE customerId IS NOT NULL GROUP BY customerId),
ids AS (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL)
SELECT ids.customerId,
       CAST(coalesce(per.n, 0) AS BIGINT) AS numberAccounts,
       CAST(coalesce(per.total, 0) AS BIGINT) AS totalBalance,
       CASE WHEN coalesce(per.n, 0) > 0 THEN CAST(per.total AS DOUBLE) / per.n ELSE 0.0 END AS averageBalance
FROM ids LEFT JOIN per USING (customerId)
