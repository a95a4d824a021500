WITH p AS (SELECT customer_id, id, points, price_limit, available_limit, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END)::DATE AS day FROM points_changes),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, day ORDER BY id DESC) AS rn FROM p WHERE day IS NOT NULL) WHERE rn = 1),
o AS (SELECT id, customer_id, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END)::DATE AS day FROM (SELECT DISTINCT * FROM eshop_orders))
SELECT o.id AS order_ID, o.customer_id AS cust_ID, d.points, d.price_limit AS "limit", d.available_limit
FROM o LEFT JOIN d ON d.customer_id = o.customer_id AND d.day = o.day
