SELECT id AS order_ID, (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END) AS due_date, (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) AS payment_date, payment_state,
       dpd::INT AS DPD, CASE WHEN dpd >= 1 THEN '1' ELSE '0' END AS DPD1, CASE WHEN dpd >= 4 THEN '1' ELSE '0' END AS DPD4,
       CASE WHEN dpd >= 10 THEN '1' ELSE '0' END AS DPD10, CASE WHEN dpd >= 20 THEN '1' ELSE '0' END AS DPD20,
       CASE WHEN dpd >= 30 THEN '1' ELSE '0' END AS DPD30, CASE WHEN dpd >= 60 THEN '1' ELSE '0' END AS DPD60,
       CASE WHEN dpd >= 90 THEN '1' ELSE '0' END AS DPD90
FROM (SELECT *, (CASE WHEN datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) < 0 THEN 0 ELSE datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) END) AS dpd FROM (SELECT DISTINCT * FROM eshop_orders))
