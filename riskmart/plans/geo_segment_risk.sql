WITH sg AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,10)) END) AS ov, coalesce((CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geoapply_response.geo_segmentation') = 'VARCHAR' THEN json_extract_string(v.computed_attrs, '$.geoapply_response.geo_segmentation') END), (CASE WHEN json_valid(v.computed_attrs) AND json_type(v.computed_attrs, '$.geo_apply_response.geo_segmentation') = 'VARCHAR' THEN json_extract_string(v.computed_attrs, '$.geo_apply_response.geo_segmentation') END)) AS geo_segment
  FROM validator_runs r JOIN validator_results v ON v.validator_set_result_id = r.id
  WHERE ((CASE WHEN regexp_full_match(trim(r.order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(r.order_id) AS DECIMAL(38,10)) END) IS NOT NULL AND r.state IS NOT NULL AND r.state <> 5) AND v.result IS NOT NULL AND v.result <> '8'
    AND v.validator_slug = 'address-06' AND v.computed_attrs IS NOT NULL AND v.computed_attrs <> '{}'),
o AS (SELECT id, (CASE WHEN datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) < 0 THEN 0 ELSE datediff('day', (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END), (CASE WHEN payment_state = '2' THEN (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) ELSE DATE '2026-01-15' END)) END) AS dpd FROM (SELECT DISTINCT * FROM eshop_orders))
SELECT geo_segment, count(*) AS orders, count(*) FILTER (WHERE dpd >= 30) AS dpd30_orders
FROM sg JOIN o ON o.id::DECIMAL(38,10) = sg.ov WHERE geo_segment IS NOT NULL GROUP BY geo_segment
