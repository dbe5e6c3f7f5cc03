-- Every valid address change, numbered per address, with the customers it moved from and to.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM (SELECT DISTINCT * FROM address_feed)),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok),
initial AS (SELECT DISTINCT addressId, customerId AS owner FROM address_data),
numbered AS (
  SELECT *, row_number() OVER w AS nr, lag(customerId) OVER w AS before
  FROM chk WHERE valid WINDOW w AS (PARTITION BY addressId ORDER BY arrival_time, feed_id))
SELECT addressId, nr AS changeNumber, feed_id, CASE WHEN nr = 1 THEN owner ELSE before END AS fromCustomerId,
       customerId AS toCustomerId, address, arrival_time
FROM numbered LEFT JOIN initial USING (addressId)
