-- account_data with balances parsed to 64-bit integers (NULL when invalid).
SELECT customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance
FROM account_data
