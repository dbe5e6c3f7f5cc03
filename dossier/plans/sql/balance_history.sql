-- Per customer and day on which they changed: accounts owned and their total at the day's close.
-- Every day's whole state is formed from the messages up to then and compared with the day before.
WITH v AS (
  SELECT DISTINCT feed_id, customerId, accountId, lower(op) AS op, event_time,
         TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance
  FROM account_feed
  WHERE lower(op) = 'delete'
     OR (lower(op) = 'upsert' AND TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL)),
states AS (
  SELECT DISTINCT accountId, customerId, 'upsert' AS op, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS event_time, 0 AS feed_id,
         TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance
  FROM account_data
  UNION ALL SELECT accountId, customerId, op, event_time, feed_id, balance FROM v),
held AS (  -- from the close of which day to the close of which day each state held
  SELECT *, CAST(event_time AS DATE) AS first_day,
         coalesce(lead(CAST(event_time AS DATE)) OVER (PARTITION BY accountId ORDER BY event_time, feed_id), DATE '2999-01-01') AS end_day
  FROM states),
owned AS (SELECT * FROM held WHERE op = 'upsert' AND first_day < end_day AND customerId IS NOT NULL),
days AS (SELECT DISTINCT customerId, day FROM (
  SELECT customerId, first_day AS day FROM owned UNION ALL SELECT customerId, end_day FROM owned) WHERE day BETWEEN DATE '1950-01-01' AND DATE '2900-01-01'),
closing AS (
  SELECT d.customerId, d.day,
         count(o.accountId) FILTER (WHERE o.first_day <= d.day AND d.day < o.end_day) AS accounts,
         coalesce(sum(o.balance) FILTER (WHERE o.first_day <= d.day AND d.day < o.end_day), 0) AS total,
         count(o.accountId) FILTER (WHERE o.first_day < d.day AND d.day <= o.end_day) AS accounts_before,
         coalesce(sum(o.balance) FILTER (WHERE o.first_day < d.day AND d.day <= o.end_day), 0) AS total_before
  FROM days d JOIN owned o USING (customerId) GROUP BY ALL)
SELECT customerId, day, accounts, CAST(total AS BIGINT) AS totalBalance
FROM closing WHERE accounts <> accounts_before OR total <> total_before
