SELECT validator_set_slug, state, count(*) AS runs, count(DISTINCT TRY_CAST((CASE WHEN regexp_full_match(trim(order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(order_id) AS DECIMAL(38,0)) END) AS BIGINT)) AS orders
FROM validator_runs GROUP BY validator_set_slug, state
