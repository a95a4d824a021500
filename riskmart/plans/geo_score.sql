SELECT DISTINCT TRY_CAST((CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,0)) END) AS BIGINT) AS order_id, coalesce((CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geoapply_response.geo_segmentation') = 'VARCHAR' THEN json_extract_string(v.computed_attrs, '$.geoapply_response.geo_segmentation') END), (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geo_apply_response.geo_segmentation') = 'VARCHAR' THEN json_extract_string(v.computed_attrs, '$.geo_apply_response.geo_segmentation') END)) AS geo_segment,
       coalesce((CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geoapply_response.probability_of_default') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.geoapply_response.probability_of_default') AS DECIMAL(38,0)) END), (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geo_apply_response.probability_of_default') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.geo_apply_response.probability_of_default') AS DECIMAL(38,0)) END)) AS geo_PD, (coalesce((CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geoapply_response.rate_of_enforceability') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.geoapply_response.rate_of_enforceability') AS DECIMAL(38,0)) END), (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geo_apply_response.rate_of_enforceability') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.geo_apply_response.rate_of_enforceability') AS DECIMAL(38,0)) END)) / 100)::DECIMAL(38,6) AS geo_ER,
       coalesce((CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geoapply_response.is_government_office_address') = 'BOOLEAN' THEN json_extract_string(v.computed_attrs, '$.geoapply_response.is_government_office_address') = 'true' END), (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geo_apply_response.is_government_office_address') = 'BOOLEAN' THEN json_extract_string(v.computed_attrs, '$.geo_apply_response.is_government_office_address') = 'true' END)) AS is_gov_office, coalesce((CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geoapply_response.income_decile') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.geoapply_response.income_decile') AS DECIMAL(38,0)) END), (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geo_apply_response.income_decile') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v.computed_attrs, '$.geo_apply_response.income_decile') AS DECIMAL(38,0)) END)) AS income_decile
FROM validator_runs r JOIN validator_results v ON v.validator_set_result_id = r.id
WHERE ((CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,10)) END) IS NOT NULL AND r.state IS NOT NULL AND r.state <> 5) AND v.result IS NOT NULL AND v.result <> '8'
  AND v.validator_slug = 'address-06' AND v.computed_attrs IS NOT NULL AND v.computed_attrs <> '{}'
