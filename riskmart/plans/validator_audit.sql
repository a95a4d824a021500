WITH o AS (SELECT DISTINCT id, eshop_id FROM eshop_orders),
r AS (SELECT r.*, CASE WHEN (CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,10)) END) IS NOT NULL THEN 'order' WHEN (CASE WHEN regexp_full_match(trim(r.precheck_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.precheck_id) AS DECIMAL(38,10)) END) IS NOT NULL THEN 'precheck' END AS run FROM validator_runs r)
SELECT DATE '2026-01-15' AS rep_date, CASE WHEN r.run = 'order' THEN s.name END AS eshop_name,
       CASE WHEN r.run = 'order' THEN (CASE WHEN regexp_full_match(trim(r.customer_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.customer_id) AS DECIMAL(38,0)) END) END AS customer_id,
       r.run, r.order_id, r.precheck_id, r.id AS valset_id, r.validator_set_id AS valset_desc, r.created_at, r.state AS valset_result_code,
       v.validator_slug AS validator, v.validator_config_id, v.result AS val_result_code, v.fail_action, v.computed_attrs, v.message
FROM r LEFT JOIN o ON r.run = 'order' AND o.id::DECIMAL(38,10) = (CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,10)) END)
LEFT JOIN eshops s ON s.id = o.eshop_id
LEFT JOIN validator_results v ON v.validator_set_result_id = r.id
WHERE o.eshop_id IS NULL OR o.eshop_id <> 1
