-- Each distinct customer record joined with every account of its id (once per
-- copy of the record), grouped on the whole record.
WITH acc AS (SELECT customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data),
ca AS (
  SELECT c.customerId, c.forename, c.surname,
         coalesce(list(struct_pack(customerId := a.customerId, accountId := a.accountId, balance := a.balance)
                       ORDER BY a.accountId, a.balance) FILTER (WHERE a.accountId IS NOT NULL), []) AS accounts,
         CAST(count(a.accountId) AS DECIMAL(38,0)) AS numberAccounts,
         CAST(coalesce(sum(a.balance), 0) AS BIGINT) AS totalBalance,
         CASE WHEN count(a.accountId) > 0 THEN CAST(sum(a.balance) AS DOUBLE) / count(a.accountId) ELSE 0.0 END AS averageBalance
  FROM customer_data c LEFT JOIN acc a ON a.customerId = c.customerId
  GROUP BY c.customerId, c.forename, c.surname)
SELECT * FROM ca
