SELECT o.eshop_id, s.name AS eshop_name, count(*) AS orders, count(*) FILTER (WHERE dpd >= 1) AS dpd1_orders,
       count(*) FILTER (WHERE dpd >= 30) AS dpd30_orders, count(*) FILTER (WHERE dpd >= 90) AS dpd90_orders
FROM (SELECT eshop_id, (CASE WHEN datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) < 0 THEN 0 ELSE datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) END) AS dpd FROM (SELECT * FROM (SELECT DISTINCT * FROM eshop_orders) WHERE eshop_id IS NOT NULL AND eshop_id <> 1)) o LEFT JOIN eshops s ON s.id = o.eshop_id
GROUP BY o.eshop_id, s.name
