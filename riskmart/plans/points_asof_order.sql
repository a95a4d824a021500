WITH p AS (SELECT customer_id, id, points, price_limit, available_limit, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) AS ts FROM points_changes),
o AS (SELECT id, customer_id, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) AS ts FROM (SELECT DISTINCT * FROM eshop_orders)),
m AS (SELECT o.id AS oid, p.*, row_number() OVER (PARTITION BY o.id ORDER BY p.ts DESC, p.id DESC) AS rn
      FROM o JOIN p ON p.customer_id = o.customer_id AND p.ts <= o.ts)
SELECT o.id AS order_ID, o.customer_id AS cust_ID, m.id AS change_id, m.points, m.price_limit AS "limit", m.available_limit
FROM o LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON m.oid = o.id
