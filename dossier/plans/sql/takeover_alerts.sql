-- Valid account messages that follow a valid address message of the same customer within 24 hours.
WITH accounts AS (
  SELECT DISTINCT feed_id, customerId, accountId, arrival_time FROM account_feed
  WHERE lower(op) = 'delete'
     OR (lower(op) = 'upsert' AND TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL)),
tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM (SELECT DISTINCT feed_id, customerId, address, arrival_time FROM address_feed)),
addresses AS (
  SELECT feed_id, customerId, arrival_time FROM tok
  WHERE regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL AND len(t) >= 4)
SELECT c.feed_id, c.customerId, c.accountId, c.arrival_time, count(*) AS addressChanges,
       arg_max(a.feed_id, (a.arrival_time, a.feed_id)) AS addressFeedId
FROM accounts c JOIN addresses a
  ON a.customerId = c.customerId AND a.arrival_time <= c.arrival_time AND a.arrival_time >= c.arrival_time - INTERVAL 24 HOUR
GROUP BY ALL
