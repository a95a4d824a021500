WITH o AS (SELECT (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END)::DATE AS made, (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END) AS due, CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '9999-12-31' END AS paid
           FROM (SELECT DISTINCT * FROM eshop_orders) WHERE eshop_id <> 1),
m AS (SELECT (d - INTERVAL 1 DAY)::DATE AS month_end, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS next_end
      FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(d)),
moves AS (SELECT month_end, CASE WHEN month_end - due >= 90 THEN '90' WHEN month_end - due >= 60 THEN '60' WHEN month_end - due >= 30 THEN '30' WHEN month_end - due >= 20 THEN '20' WHEN month_end - due >= 10 THEN '10' WHEN month_end - due >= 4 THEN '4' WHEN month_end - due >= 1 THEN '1' ELSE '0' END AS bucket_from, CASE WHEN paid <= next_end THEN 'paid' ELSE CASE WHEN next_end - due >= 90 THEN '90' WHEN next_end - due >= 60 THEN '60' WHEN next_end - due >= 30 THEN '30' WHEN next_end - due >= 20 THEN '20' WHEN next_end - due >= 10 THEN '10' WHEN next_end - due >= 4 THEN '4' WHEN next_end - due >= 1 THEN '1' ELSE '0' END END AS bucket_to
          FROM o JOIN m ON made <= month_end AND paid > month_end WHERE due IS NOT NULL)
SELECT month_end, bucket_from, bucket_to, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY month_end, bucket_from) AS share
FROM moves GROUP BY month_end, bucket_from, bucket_to
