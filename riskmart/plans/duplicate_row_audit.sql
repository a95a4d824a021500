SELECT 'eshop_orders' AS table_name, (SELECT count(*) FROM eshop_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM eshop_orders)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT id FROM eshop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_goods' AS table_name, (SELECT count(*) FROM order_goods) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_goods)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT id FROM order_goods WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'credit_bonuses' AS table_name, (SELECT count(*) FROM credit_bonuses) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_bonuses)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM credit_bonuses WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_histories' AS table_name, (SELECT count(*) FROM shop_histories) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_histories)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM shop_histories WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'points_changes' AS table_name, (SELECT count(*) FROM points_changes) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM points_changes)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT id FROM points_changes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'validator_runs' AS table_name, (SELECT count(*) FROM validator_runs) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM validator_runs)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT id FROM validator_runs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'validator_results' AS table_name, (SELECT count(*) FROM validator_results) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM validator_results)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT validator_set_result_id FROM validator_results WHERE validator_set_result_id IS NOT NULL GROUP BY validator_set_result_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'eshops' AS table_name, (SELECT count(*) FROM eshops) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM eshops)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT id FROM eshops WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'debit_cards' AS table_name, (SELECT count(*) FROM debit_cards) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM debit_cards)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT UNI_PT_KEY FROM debit_cards WHERE UNI_PT_KEY IS NOT NULL GROUP BY UNI_PT_KEY HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'card_trn_totals' AS table_name, (SELECT count(*) FROM card_trn_totals) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM card_trn_totals)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT CARD_NUM FROM card_trn_totals WHERE CARD_NUM IS NOT NULL GROUP BY CARD_NUM HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'account_balances' AS table_name, (SELECT count(*) FROM account_balances) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM account_balances)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT SRC_ID FROM account_balances WHERE SRC_ID IS NOT NULL GROUP BY SRC_ID HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'credit_cards' AS table_name, (SELECT count(*) FROM credit_cards) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_cards)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT UNI_PT_KEY FROM credit_cards WHERE UNI_PT_KEY IS NOT NULL GROUP BY UNI_PT_KEY HAVING count(*) > 1)) AS repeated_keys
