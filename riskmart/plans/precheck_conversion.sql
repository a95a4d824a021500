WITH runs AS (
  SELECT TRY_CAST(trim(precheck_id) AS DECIMAL(38,10)) AS id,
         min(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) AS ts
  FROM validator_runs WHERE regexp_full_match(trim(precheck_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') GROUP BY 1),
orders AS (
  SELECT DISTINCT id, customer_id, eshop_id, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END AS ts
  FROM eshop_orders),
prechecks AS (
  SELECT p.precheck_id, p.eshop_id, CASE WHEN regexp_full_match(trim(matched_customer_id), '-?[0-9]+') THEN TRY_CAST(trim(matched_customer_id) AS BIGINT) END AS customer, runs.ts
  FROM (SELECT DISTINCT * FROM shop_extracts WHERE extract = 'prechecks' AND eshop_id IS DISTINCT FROM 1) p JOIN runs ON runs.id = p.precheck_id WHERE runs.ts IS NOT NULL),
found AS (
  SELECT p.precheck_id, p.eshop_id, p.customer, count(o.id) > 0 AS any_shop, count(CASE WHEN o.eshop_id = p.eshop_id THEN 1 END) > 0 AS same_shop
  FROM prechecks p LEFT JOIN orders o ON o.customer_id = p.customer AND o.ts >= p.ts AND o.ts < p.ts + INTERVAL 720 HOURS GROUP BY ALL)
SELECT eshop_id, count(*) AS prechecks, count(customer) AS known, count(CASE WHEN any_shop THEN 1 END) AS converted, count(CASE WHEN same_shop THEN 1 END) AS converted_here
FROM found GROUP BY eshop_id
