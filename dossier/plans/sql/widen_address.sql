-- Raw address rows with the four parsed fields added as NULL.
SELECT addressId, customerId, address, CAST(NULL AS INTEGER) AS number,
       CAST(NULL AS VARCHAR) AS road, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS country
FROM address_data
