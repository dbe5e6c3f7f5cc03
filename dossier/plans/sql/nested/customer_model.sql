-- Customer rows as they are, with the fullname struct.
SELECT customerId, forename, surname, struct_pack(firstName := forename, surname := surname) AS fullname
FROM customer_data
