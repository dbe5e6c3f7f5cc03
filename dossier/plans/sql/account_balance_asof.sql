-- Each account as it stood at 2026-02-15 00:00 UTC: only messages with event time
-- up to then count, whenever they arrived.
WITH msg AS (SELECT DISTINCT feed_id, customerId, accountId, balance, lower(op) AS op, event_time, arrival_time
             FROM account_feed),
v AS (SELECT feed_id, customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance, op, event_time, arrival_time
      FROM msg WHERE op IN ('upsert', 'delete') AND (op = 'delete' OR TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL)),
init AS (SELECT DISTINCT accountId, customerId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data),
w AS (SELECT * FROM v WHERE event_time <= TIMESTAMPTZ '2026-02-15 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY event_time DESC, feed_id DESC) = 1),
final AS (
  SELECT accountId, customerId, balance, CAST(NULL AS TIMESTAMPTZ) AS lastEventTime FROM init
  WHERE accountId NOT IN (SELECT accountId FROM w)
  UNION ALL
  SELECT accountId, customerId, balance, event_time FROM w WHERE op = 'upsert')
SELECT accountId, customerId, balance, lastEventTime AS asOfEventTime FROM final
