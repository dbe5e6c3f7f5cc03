-- Customer ids carried by two or more rows, with the number of name variants.
SELECT customerId, count(*) AS rows,
       count(DISTINCT struct_pack(f := forename, s := surname)) AS variants
FROM customer_data WHERE customerId IS NOT NULL
GROUP BY customerId HAVING count(*) >= 2
