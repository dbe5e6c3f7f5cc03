-- Per distinct customer record: account count (once per copy), exact total and average.
WITH acc AS (SELECT customerId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance
             FROM account_data),
recs AS (SELECT customerId, forename, surname, count(*) AS k FROM customer_data GROUP BY ALL),
per AS (SELECT customerId, count(*) AS n, sum(balance) AS total FROM acc
        WHERE customerId IS NOT NULL GROUP BY customerId)
SELECT r.customerId, r.forename, r.surname,
       CAST(coalesce(p.n, 0) * r.k AS DECIMAL(38,0)) AS numberAccounts,
       CAST(coalesce(p.total, 0) * r.k AS BIGINT) AS totalBalance,
       CASE WHEN coalesce(p.n, 0) > 0 THEN CAST(p.total * r.k AS DOUBLE) / (p.n * r.k) ELSE 0.0 END AS averageBalance
FROM recs r LEFT JOIN per p ON p.customerId = r.customerId
