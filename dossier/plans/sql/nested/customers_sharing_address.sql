-- Address texts shared by two or more customer ids.
SELECT address, count(DISTINCT customerId) AS customers, list_sort(list(DISTINCT customerId)) AS customerIds
FROM address_data WHERE address IS NOT NULL AND customerId IS NOT NULL
GROUP BY address HAVING count(DISTINCT customerId) >= 2
