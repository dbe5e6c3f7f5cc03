-- Distinct customer records with no account, no address, or neither.
WITH recs AS (SELECT DISTINCT customerId, forename, surname FROM customer_data),
f AS (SELECT r.*,
             NOT EXISTS (SELECT 1 FROM account_data a WHERE a.customerId = r.customerId) AS noAccounts,
             NOT EXISTS (SELECT 1 FROM address_data d WHERE d.customerId = r.customerId) AS noAddresses
      FROM recs r)
SELECT * FROM f WHERE noAccounts OR noAddresses
