-- Valid account messages that arrived at least 30 days after the account's previous one.
WITH v AS (
  SELECT DISTINCT feed_id, customerId, accountId, arrival_time FROM account_feed
  WHERE lower(op) = 'delete'
     OR (lower(op) = 'upsert' AND TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL)),
ordered AS (
  SELECT *, lag(arrival_time) OVER (PARTITION BY accountId ORDER BY arrival_time, feed_id) AS quietSince FROM v)
SELECT feed_id, accountId, customerId, quietSince, arrival_time
FROM ordered WHERE arrival_time >= quietSince + INTERVAL 720 HOUR
