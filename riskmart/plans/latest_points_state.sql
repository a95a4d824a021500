SELECT customer_id, id AS change_id, created_at, points, price_limit, available_limit
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn FROM points_changes WHERE customer_id IS NOT NULL)
WHERE rn = 1
