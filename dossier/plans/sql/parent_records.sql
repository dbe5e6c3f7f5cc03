-- Distinct customer records with their number of copies.
SELECT customerId, forename, surname, count(*) AS copies FROM customer_data GROUP BY ALL
