-- Each account-change message's balance text, its 64-bit value and validity.
SELECT feed_id, balance, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balanceValue, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL AS valid FROM account_feed
