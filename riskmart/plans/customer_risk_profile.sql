WITH o AS (SELECT customer_id, count(*) AS orders,
            sum((CASE WHEN regexp_full_match(debt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(debt AS DECIMAL(18,2)) END)) FILTER (WHERE payment_state IS DISTINCT FROM '2')::DECIMAL(20,2) AS open_debt,
            max((CASE WHEN datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) < 0 THEN 0 ELSE datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) END))::INT AS max_dpd, count(*) FILTER (WHERE (CASE WHEN datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) < 0 THEN 0 ELSE datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) END) >= 30) AS dpd30_orders
          FROM (SELECT DISTINCT * FROM eshop_orders) WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (SELECT customer_id, max((CASE WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) < 0.0362794291 THEN 'A'
            WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) < 0.0738265435 THEN 'B'
            WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) < 0.12 THEN 'C'
            WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) <= 1 THEN 'D' END)) AS worst_fraud_grade FROM credit_bonuses WHERE customer_id IS NOT NULL GROUP BY customer_id),
m AS (SELECT DISTINCT customer_id FROM points_changes WHERE description = 'Migrace zákazníka ze staré aplikace HC Lymet')
SELECT o.customer_id, o.orders, o.open_debt, o.max_dpd, o.dpd30_orders, g.worst_fraud_grade,
       CASE WHEN m.customer_id IS NOT NULL THEN '1' ELSE '0' END AS migrated_from_HC
FROM o LEFT JOIN g USING (customer_id) LEFT JOIN m USING (customer_id)
