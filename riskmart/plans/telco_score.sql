SELECT TRY_CAST((CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,0)) END) AS BIGINT) AS order_id,
       CASE WHEN (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.telco_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.telco_score') AS DOUBLE) END) IS NOT NULL THEN 'Yes' ELSE 'No' END AS telco_consent,
       (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.telco_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.telco_score') AS DOUBLE) END) AS telco_score
FROM validator_runs r JOIN validator_results v ON v.validator_set_result_id = r.id
WHERE ((CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,10)) END) IS NOT NULL AND r.state IS NOT NULL AND r.state <> 5) AND v.validator_slug = 'phone-04' AND v.validator_config_id IN ('91', '92')
