-- Rows, distinct rows (NULLs equal) and exact repeats in each raw table.
WITH t AS (
  SELECT 'customer_data' AS tableName, (SELECT count(*) FROM customer_data) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_data)) AS distinctRows
  UNION ALL
  SELECT 'account_data' AS tableName, (SELECT count(*) FROM account_data) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM account_data)) AS distinctRows
  UNION ALL
  SELECT 'address_data' AS tableName, (SELECT count(*) FROM address_data) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM address_data)) AS distinctRows
  UNION ALL
  SELECT 'account_feed' AS tableName, (SELECT count(*) FROM account_feed) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM account_feed)) AS distinctRows
  UNION ALL
  SELECT 'address_feed' AS tableName, (SELECT count(*) FROM address_feed) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM address_feed)) AS distinctRows
)
SELECT tableName, rows, distinctRows, rows - distinctRows AS repeatedRows FROM t
