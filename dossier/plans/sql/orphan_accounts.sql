-- Account rows whose customer id is NULL or names no customer.
SELECT customerId, accountId, balance FROM account_data a
WHERE a.customerId IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_data c WHERE c.customerId = a.customerId)
