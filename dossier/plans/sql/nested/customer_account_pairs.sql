-- Every customer row with every account of its id; unmatched rows get a NULL account.
SELECT c.customerId, c.forename, c.surname,
       CASE WHEN a.accountId IS NULL THEN NULL
            ELSE struct_pack(customerId := a.customerId, accountId := a.accountId, balance := a.balance) END AS account
FROM customer_data c
LEFT JOIN (SELECT customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data) a ON a.customerId = c.customerId
