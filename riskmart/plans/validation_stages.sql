WITH q AS (SELECT TRY_CAST((CASE WHEN regexp_full_match(trim(order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(order_id) AS DECIMAL(38,0)) END) AS BIGINT) AS order_key, state, validator_set_slug FROM validator_runs
           WHERE ((CASE WHEN regexp_full_match(trim(order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(order_id) AS DECIMAL(38,10)) END) IS NOT NULL AND state IS NOT NULL AND state <> 5) AND validator_set_slug IN ('CUSTOMER_CREATED', 'FIRST_ORDER_APPROVING', 'SECOND_ORDER_APPROVING', 'ADDED_ID_CARD_DATA', 'ADDED_PERSONAL_ID'))
SELECT order_key AS order_id, valresult_customer_created, valresult_first_order, valresult_second_order, valresult_ID_card, valresult_personal_id
FROM (SELECT DISTINCT order_key FROM q) k
LEFT JOIN (SELECT DISTINCT order_key, state AS valresult_customer_created FROM q WHERE validator_set_slug = 'CUSTOMER_CREATED') s0 USING (order_key)
LEFT JOIN (SELECT DISTINCT order_key, state AS valresult_first_order FROM q WHERE validator_set_slug = 'FIRST_ORDER_APPROVING') s1 USING (order_key)
LEFT JOIN (SELECT DISTINCT order_key, state AS valresult_second_order FROM q WHERE validator_set_slug = 'SECOND_ORDER_APPROVING') s2 USING (order_key)
LEFT JOIN (SELECT DISTINCT order_key, state AS valresult_ID_card FROM q WHERE validator_set_slug = 'ADDED_ID_CARD_DATA') s3 USING (order_key)
LEFT JOIN (SELECT DISTINCT order_key, state AS valresult_personal_id FROM q WHERE validator_set_slug = 'ADDED_PERSONAL_ID') s4 USING (order_key)
