WITH a AS (SELECT id, (CASE WHEN regexp_full_match(trim(order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(order_id) AS DECIMAL(38,10)) END) AS ov FROM validator_runs
           WHERE ((CASE WHEN regexp_full_match(trim(order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(order_id) AS DECIMAL(38,10)) END) IS NOT NULL AND state IS NOT NULL AND state <> 5) AND validator_set_slug IN ('FIRST_ORDER_APPROVING', 'SECOND_ORDER_APPROVING')),
s AS (SELECT DISTINCT validator_set_result_id FROM validator_results
      WHERE validator_slug = 'phone-04' AND validator_config_id IN ('91', '92') AND (CASE WHEN json_valid(computed_attrs) AND json_type(computed_attrs, '$.telco_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(computed_attrs, '$.telco_score') AS DOUBLE) END) IS NOT NULL),
po AS (SELECT ov, bool_or(s.validator_set_result_id IS NOT NULL) AS scored FROM a LEFT JOIN s ON s.validator_set_result_id = a.id GROUP BY ov)
SELECT o.eshop_id, count(*) AS approved_orders, count(*) FILTER (WHERE scored) AS scored_orders
FROM (SELECT * FROM (SELECT DISTINCT * FROM eshop_orders) WHERE eshop_id IS NOT NULL AND eshop_id <> 1) o JOIN po ON po.ov = o.id::DECIMAL(38,10) GROUP BY o.eshop_id
