-- The last valid message of each account and day; days with a message that arrived from 25 March on are rewritten.
WITH v AS (
  SELECT DISTINCT feed_id, customerId, accountId, lower(op) AS op, event_time, arrival_time, CAST(event_time AS DATE) AS day,
         TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance
  FROM account_feed
  WHERE lower(op) = 'delete'
     OR (lower(op) = 'upsert' AND TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL))
SELECT day, accountId, feed_id, customerId, op, balance,
       day IN (SELECT day FROM v WHERE arrival_time >= TIMESTAMPTZ '2026-03-25 00:00:00+00') AS rewritten
FROM v QUALIFY row_number() OVER (PARTITION BY day, accountId ORDER BY event_time DESC, feed_id DESC) = 1
