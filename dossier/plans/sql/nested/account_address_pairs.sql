-- Each customer-accounts row with each parsed address of its id; NULL when none.
WITH acc AS (SELECT customerId, accountId, TRY_CAST(regexp_extract(balance, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS balance FROM account_data),
ca AS (
  SELECT c.customerId, c.forename, c.surname,
         coalesce(list(struct_pack(customerId := a.customerId, accountId := a.accountId, balance := a.balance)
                       ORDER BY a.accountId, a.balance) FILTER (WHERE a.accountId IS NOT NULL), []) AS accounts,
         CAST(count(a.accountId) AS DECIMAL(38,0)) AS numberAccounts,
         CAST(coalesce(sum(a.balance), 0) AS BIGINT) AS totalBalance,
         CASE WHEN count(a.accountId) > 0 THEN CAST(sum(a.balance) AS DOUBLE) / count(a.accountId) ELSE 0.0 END AS averageBalance
  FROM customer_data c LEFT JOIN acc a ON a.customerId = c.customerId
  GROUP BY c.customerId, c.forename, c.surname),
tok AS (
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
         CASE WHEN valid THEN t[4] END AS country
  FROM chk),
SELECT ca.customerId, ca.forename, ca.surname, ca.numberAccounts, ca.totalBalance, ca.averageBalance,
       CASE WHEN p.addressId IS NULL THEN NULL ELSE struct_pack(addressId := p.addressId, customerId := p.customerId,
            address := p.address, number := p.number, road := p.road, city := p.city, country := p.country) END AS address
FROM ca LEFT JOIN parsed p ON p.customerId = ca.customerId
