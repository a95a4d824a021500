SELECT g AS fraud_rating, count(*) AS pairs, count(*) FILTER (WHERE dpd >= 30) AS dpd30_pairs
FROM (SELECT o.id, (CASE WHEN datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) < 0 THEN 0 ELSE datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) END) AS dpd, (CASE WHEN (CASE WHEN regexp_full_match(trim(b.fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(b.fraud_score) AS DECIMAL(38,18)) END) < 0.0362794291 THEN 'A'
            WHEN (CASE WHEN regexp_full_match(trim(b.fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(b.fraud_score) AS DECIMAL(38,18)) END) < 0.0738265435 THEN 'B'
            WHEN (CASE WHEN regexp_full_match(trim(b.fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(b.fraud_score) AS DECIMAL(38,18)) END) < 0.12 THEN 'C'
            WHEN (CASE WHEN regexp_full_match(trim(b.fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(b.fraud_score) AS DECIMAL(38,18)) END) <= 1 THEN 'D' END) AS g
      FROM (SELECT * FROM (SELECT DISTINCT * FROM eshop_orders) WHERE eshop_id IS NOT NULL AND eshop_id <> 1) o LEFT JOIN credit_bonuses b ON b.customer_id = o.customer_id)
GROUP BY g
