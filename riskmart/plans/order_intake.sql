SELECT id AS order_id, customer_id, eshop_id, type,
       (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) AS created_at,
       TRY_CAST(total_price AS DECIMAL(18,2)) AS total_price, (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END) AS due_date, (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) AS payment_date,
       payment_state, debt_state
FROM (SELECT DISTINCT * FROM eshop_orders)
WHERE (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) IS NOT NULL AND regexp_full_match(total_price, '[+-]?[0-9]+(\.[0-9]{0,2})?')
