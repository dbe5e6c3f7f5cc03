-- Valid account messages per hour of event time, leaving out those arriving more
-- than an hour after their window ends.
WITH msg AS (SELECT DISTINCT feed_id, customerId, accountId, balance, lower(op) AS op, event_time, arrival_time
             FROM account_feed),
v AS (SELECT feed_id, customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance, op, event_time, arrival_time
      FROM msg WHERE op IN ('upsert', 'delete') AND (op = 'delete' OR TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL)),
h AS (SELECT *, date_trunc('hour', event_time) AS ws FROM v)
SELECT ws AS windowStart, ws + INTERVAL 1 HOUR AS windowEnd, count(*) AS messages,
       count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       CAST(coalesce(sum(balance) FILTER (WHERE op = 'upsert'), 0) AS BIGINT) AS upsertBalance
FROM h WHERE arrival_time <= ws + INTERVAL 2 HOUR
GROUP BY ws
