-- Customer records whose British Virgin Islands flag differs between the stored
-- addresses and the addresses after the address feed is applied.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM (SELECT DISTINCT * FROM address_feed)),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok),
w AS (SELECT * FROM chk WHERE valid
      QUALIFY row_number() OVER (PARTITION BY addressId ORDER BY arrival_time DESC, feed_id DESC) = 1),
init AS (SELECT DISTINCT addressId, customerId, address FROM address_data),
after_rows AS (SELECT addressId, customerId, address FROM init WHERE addressId NOT IN (SELECT addressId FROM w)
               UNION ALL SELECT addressId, customerId, address FROM w),
b_tok AS (SELECT customerId, string_split(regexp_replace(address, '(, )+$', ''), ', ') AS t FROM address_data),
a_tok AS (SELECT customerId, string_split(regexp_replace(address, '(, )+$', ''), ', ') AS t FROM after_rows),
b AS (SELECT DISTINCT customerId FROM b_tok
      WHERE regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL AND len(t) >= 4
        AND lower(replace(replace(replace(t[4], 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = 'british virgin islands'),
a AS (SELECT DISTINCT customerId FROM a_tok
      WHERE regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL AND len(t) >= 4
        AND lower(replace(replace(replace(t[4], 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = 'british virgin islands'),
recs AS (SELECT DISTINCT customerId, forename, surname FROM customer_data)
SELECT r.customerId, r.forename, r.surname, b.customerId IS NOT NULL AS before, a.customerId IS NOT NULL AS after
FROM recs r LEFT JOIN b ON b.customerId = r.customerId LEFT JOIN a ON a.customerId = r.customerId
WHERE (b.customerId IS NOT NULL) <> (a.customerId IS NOT NULL)
