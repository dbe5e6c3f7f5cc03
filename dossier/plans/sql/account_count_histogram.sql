-- Number of distinct customer records per number of accounts.
WITH recs AS (SELECT customerId, forename, surname, count(*) AS k FROM customer_data GROUP BY ALL),
per AS (SELECT customerId, count(*) AS n FROM account_data WHERE customerId IS NOT NULL GROUP BY customerId)
SELECT CAST(coalesce(p.n, 0) * r.k AS BIGINT) AS numberAccounts, count(*) AS customers
FROM recs r LEFT JOIN per p ON p.customerId = r.customerId
GROUP BY 1
