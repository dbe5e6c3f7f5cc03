-- Valid account messages, once each, with a typed balance and a lower-cased op.
WITH msg AS (SELECT DISTINCT feed_id, customerId, accountId, balance, lower(op) AS op, event_time, arrival_time
             FROM account_feed),
v AS (SELECT feed_id, customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance, op, event_time, arrival_time
      FROM msg WHERE op IN ('upsert', 'delete') AND (op = 'delete' OR TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL))
SELECT feed_id, customerId, accountId, balance, op, event_time, arrival_time FROM v
