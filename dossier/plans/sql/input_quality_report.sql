-- Rows of each raw table that the jobs would reject or drop, by problem.
WITH known AS (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL)
SELECT 'customer_data', 'missing customerId', count(*) FROM customer_data WHERE customerId IS NULL
UNION ALL
SELECT 'account_data', 'missing customerId', count(*) FROM account_data WHERE customerId IS NULL
UNION ALL
SELECT 'account_data', 'unknown customerId', count(*) FROM account_data
WHERE customerId IS NOT NULL AND customerId NOT IN (SELECT customerId FROM known)
UNION ALL
SELECT 'account_data', 'invalid balance', count(*) FROM account_data
WHERE (balance IS NULL OR NOT regexp_full_match(balance, '\s*[+-]?[0-9]+\s*') OR TRY_CAST(trim(balance) AS BIGINT) IS NULL)
UNION ALL
SELECT 'address_data', 'missing customerId', count(*) FROM address_data WHERE customerId IS NULL
UNION ALL
SELECT 'address_data', 'unknown customerId', count(*) FROM address_data
WHERE customerId IS NOT NULL AND customerId NOT IN (SELECT customerId FROM known)
UNION ALL
SELECT 'address_data', 'invalid address', count(*) FROM address_data
WHERE NOT coalesce(regexp_matches(address, '^[+-]?[0-9]+, ') AND TRY_CAST(split_part(address, ', ', 1) AS INTEGER) IS NOT NULL
  AND len(string_split(regexp_replace(address, '(, )+$', ''), ', ')) >= 4, false)
UNION ALL
SELECT 'account_feed', 'missing customerId', count(*) FROM account_feed WHERE customerId IS NULL
UNION ALL
SELECT 'account_feed', 'unknown customerId', count(*) FROM account_feed
WHERE customerId IS NOT NULL AND customerId NOT IN (SELECT customerId FROM known)
UNION ALL
SELECT 'account_feed', 'invalid balance', count(*) FROM account_feed
WHERE (balance IS NULL OR NOT regexp_full_match(balance, '\s*[+-]?[0-9]+\s*') OR TRY_CAST(trim(balance) AS BIGINT) IS NULL) AND lower(coalesce(op, '')) <> 'delete'
UNION ALL
SELECT 'address_feed', 'missing customerId', count(*) FROM address_feed WHERE customerId IS NULL
UNION ALL
SELECT 'address_feed', 'unknown customerId', count(*) FROM address_feed
WHERE customerId IS NOT NULL AND customerId NOT IN (SELECT customerId FROM known)
UNION ALL
SELECT 'address_feed', 'invalid address', count(*) FROM address_feed
WHERE NOT coalesce(regexp_matches(address, '^[+-]?[0-9]+, ') AND TRY_CAST(split_part(address, ', ', 1) AS INTEGER) IS NOT NULL
  AND len(string_split(regexp_replace(address, '(, )+$', ''), ', ')) >= 4, false)
