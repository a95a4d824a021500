WITH late AS (SELECT id, customer_id, greatest(datediff('day', due, CASE WHEN payment_state = '2' THEN paid ELSE DATE '2026-01-15' END), 0) >= 30 AS bad, payment_state, paid
              FROM (SELECT *, (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END) AS due, (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) AS paid FROM (SELECT DISTINCT * FROM eshop_orders))
              WHERE eshop_id <> 1 AND due <= DATE '2026-01-15' - 30 AND (payment_state IS DISTINCT FROM '2' OR paid IS NOT NULL)),
telco AS (SELECT TRY_CAST((CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,0)) END) AS BIGINT) AS order_id,
       CASE WHEN (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.telco_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.telco_score') AS DOUBLE) END) IS NOT NULL THEN 'Yes' ELSE 'No' END AS telco_consent,
       (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.telco_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.telco_score') AS DOUBLE) END) AS telco_score
FROM validator_runs r JOIN validator_results v ON v.validator_set_result_id = r.id
WHERE ((CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,10)) END) IS NOT NULL AND r.state IS NOT NULL AND r.state <> 5) AND v.validator_slug = 'phone-04' AND v.validator_config_id IN ('91', '92')),
cases AS (SELECT DISTINCT 'credit_PD' AS score, id, bad, (CASE WHEN regexp_full_match(trim(credit_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(credit_score) AS DECIMAL(38,18)) END)::DOUBLE AS v FROM late JOIN credit_bonuses USING (customer_id)
          UNION ALL SELECT DISTINCT 'fraud_PD', id, bad, (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END)::DOUBLE FROM late JOIN credit_bonuses USING (customer_id)
          UNION ALL SELECT DISTINCT 'telco_score', id, bad, telco_score FROM late JOIN telco ON order_id = id),
counts AS (SELECT score, v, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g FROM cases WHERE v IS NOT NULL GROUP BY ALL),
sums AS (SELECT *, sum(b) OVER w AS bs, sum(g) OVER w AS gs, sum(b) OVER (PARTITION BY score) AS bt, sum(g) OVER (PARTITION BY score) AS gt
         FROM counts WINDOW w AS (PARTITION BY score ORDER BY v))
SELECT score, coalesce(sum(b + g), 0)::BIGINT AS cases, coalesce(sum(b), 0)::BIGINT AS bads,
       CASE WHEN any_value(bt) > 0 AND any_value(gt) > 0 THEN sum(b * (gs - g / 2)) / any_value(bt) / any_value(gt) END AS auc,
       CASE WHEN any_value(bt) > 0 AND any_value(gt) > 0 THEN max(abs(bs / nullif(bt, 0) - gs / nullif(gt, 0))) END AS ks
FROM (VALUES ('credit_PD'), ('fraud_PD'), ('telco_score')) n(score) LEFT JOIN sums USING (score) GROUP BY score
