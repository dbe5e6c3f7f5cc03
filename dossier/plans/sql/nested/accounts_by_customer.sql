-- Per customer id of account_data: its accounts sorted, count, exact total and average.
WITH acc AS (SELECT customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance
             FROM account_data WHERE customerId IS NOT NULL)
SELECT customerId,
       list(struct_pack(customerId := customerId, accountId := accountId, balance := balance) ORDER BY accountId, balance) AS accounts,
       CAST(count(*) AS DECIMAL(38,0)) AS numberAccounts, CAST(sum(balance) AS BIGINT) AS totalBalance,
       CAST(sum(balance) AS DOUBLE) / count(*) AS averageBalance
FROM acc GROUP BY customerId
