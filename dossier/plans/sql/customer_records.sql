-- customer_data as customer records.
SELECT customerId, forename, surname FROM customer_data
