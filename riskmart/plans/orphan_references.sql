SELECT 'goods_order' AS relation, count(*) AS refs, count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM eshop_orders WHERE id IS NOT NULL)) AS orphans
FROM order_goods WHERE (order_id IS NOT NULL AND trim(order_id::VARCHAR) <> '')
UNION ALL
SELECT 'result_run', count(*), count(*) FILTER (WHERE validator_set_result_id NOT IN (SELECT id FROM validator_runs WHERE id IS NOT NULL))
FROM validator_results WHERE (validator_set_result_id IS NOT NULL AND trim(validator_set_result_id::VARCHAR) <> '')
UNION ALL
SELECT 'run_order', count(*), count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(order_id) AS DECIMAL(38,10)) END) IS NULL OR (CASE WHEN regexp_full_match(trim(order_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(order_id) AS DECIMAL(38,10)) END) NOT IN (SELECT id::DECIMAL(38,10) FROM eshop_orders WHERE id IS NOT NULL))
FROM validator_runs WHERE (order_id IS NOT NULL AND trim(order_id::VARCHAR) <> '')
UNION ALL
SELECT 'order_shop', count(*), count(*) FILTER (WHERE eshop_id NOT IN (SELECT id FROM eshops WHERE id IS NOT NULL))
FROM eshop_orders WHERE (eshop_id IS NOT NULL AND trim(eshop_id::VARCHAR) <> '')
UNION ALL
SELECT 'order_scores', count(*), count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM credit_bonuses WHERE customer_id IS NOT NULL))
FROM eshop_orders WHERE (customer_id IS NOT NULL AND trim(customer_id::VARCHAR) <> '')
UNION ALL
SELECT 'trn_card', count(*), count(*) FILTER (WHERE CARD_NUM NOT IN (SELECT CARD_NUM FROM debit_cards WHERE CARD_NUM IS NOT NULL UNION SELECT CARD_NUM FROM credit_cards WHERE CARD_NUM IS NOT NULL))
FROM card_trn_totals WHERE (CARD_NUM IS NOT NULL AND trim(CARD_NUM::VARCHAR) <> '')
