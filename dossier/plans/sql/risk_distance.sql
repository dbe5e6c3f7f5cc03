-- Shared-address links from each customer to the nearest one with an address in the British Virgin Islands.
WITH RECURSIVE a AS (SELECT DISTINCT customerId, address FROM address_data WHERE customerId IS NOT NULL),
links AS (SELECT DISTINCT x.customerId AS src, y.customerId AS dst FROM a x JOIN a y USING (address) WHERE x.customerId <> y.customerId),
flagged AS (
  SELECT DISTINCT customerId FROM (SELECT customerId, string_split(regexp_replace(address, '(, )+$', ''), ', ') AS t FROM a)
  WHERE lower(replace(replace(replace(t[4], 'İ', 'i'), 'ı', 'i'), 'ſ', 's')) = 'british virgin islands'),
walk AS (
  SELECT customerId AS id, customerId AS origin, 0 AS steps FROM flagged
  UNION
  SELECT links.dst, walk.origin, walk.steps + 1 FROM walk JOIN links ON links.src = walk.id WHERE walk.steps < 12)
SELECT id AS customerId, steps, origin AS nearestId
FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY steps, origin) = 1
