-- Per distinct customer record: its account ids (sorted, repeated once per copy
-- of the record), account statistics and the British Virgin Islands flag.
WITH tok AS (
  SELECT *, CASE WHEN address <> '' AND regexp_replace(address, '(, )+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(address, '(, )+$', ''), ', ') END AS t
  FROM address_data),
chk AS (
  SELECT *, coalesce(regexp_matches(t[1], '^[+-]?[0-9]+$') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
                     AND len(t) >= 4, false) AS valid
  FROM tok),
parsed AS (
  SELECT addressId, customerId, address,
         CASE WHEN valid THEN TRY_CAST(t[1] AS INTEGER) END AS number,
         CASE WHEN valid THEN t[2] END AS road,
         CASE WHEN valid THEN t[3] END AS city,
         CASE WHEN valid THEN t[4] END AS country,
         valid
  FROM chk),
acc AS (SELECT customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data),
recs AS (SELECT customerId, forename, surname, count(*) AS k
         FROM customer_data GROUP BY ALL),
per AS (SELECT customerId, count(*) AS n, sum(balance) AS total,
               list(accountId ORDER BY accountId, balance) AS ids
        FROM acc WHERE customerId IS NOT NULL GROUP BY customerId),
flag AS (SELECT DISTINCT customerId FROM parsed
         WHERE customerId IS NOT NULL AND lower(replace(replace(replace(country, 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = 'british virgin islands')
SELECT r.customerId, r.forename, r.surname,
       coalesce(array_to_string(list_sort(flatten(list_transform(range(r.k), lambda i: p.ids))), ','), '') AS accountIds,
       CAST(coalesce(p.n, 0) * r.k AS BIGINT) AS numberAccounts,
       CAST(coalesce(p.total, 0) * r.k AS BIGINT) AS totalBalance,
       CASE WHEN coalesce(p.n, 0) > 0 THEN CAST(p.total * r.k AS DOUBLE) / (p.n * r.k) ELSE 0.0 END AS averageBalance,
       f.customerId IS NOT NULL AS linkToBVI
FROM recs r LEFT JOIN per p ON p.customerId = r.customerId
LEFT JOIN flag f ON f.customerId = r.customerId
