SELECT 'eshop_orders' AS table_name, 'created_at' AS column_name, count(created_at) AS present, count(*) FILTER (WHERE created_at IS NOT NULL AND (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) IS NULL) AS unreadable FROM eshop_orders
UNION ALL
SELECT 'eshop_orders' AS table_name, 'due_date' AS column_name, count(due_date) AS present, count(*) FILTER (WHERE due_date IS NOT NULL AND (CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END) IS NULL) AS unreadable FROM eshop_orders
UNION ALL
SELECT 'eshop_orders' AS table_name, 'payment_date' AS column_name, count(payment_date) AS present, count(*) FILTER (WHERE payment_date IS NOT NULL AND (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END) IS NULL) AS unreadable FROM eshop_orders
UNION ALL
SELECT 'eshop_orders' AS table_name, 'total_price' AS column_name, count(total_price) AS present, count(*) FILTER (WHERE total_price IS NOT NULL AND (CASE WHEN regexp_full_match(total_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(total_price AS DECIMAL(38,10)) END) IS NULL) AS unreadable FROM eshop_orders
UNION ALL
SELECT 'credit_bonuses' AS table_name, 'credit_result' AS column_name, count(credit_result) AS present, count(*) FILTER (WHERE credit_result IS NOT NULL AND NOT coalesce((CASE WHEN json_valid(credit_result) THEN json_type(credit_result) IN ('OBJECT', 'ARRAY') AND NOT regexp_matches(credit_result, '^\s|\s$') ELSE false END), false)) AS unreadable FROM credit_bonuses
UNION ALL
SELECT 'credit_bonuses' AS table_name, 'fraud_result' AS column_name, count(fraud_result) AS present, count(*) FILTER (WHERE fraud_result IS NOT NULL AND NOT coalesce((CASE WHEN json_valid(fraud_result) THEN json_type(fraud_result) IN ('OBJECT', 'ARRAY') AND NOT regexp_matches(fraud_result, '^\s|\s$') ELSE false END), false)) AS unreadable FROM credit_bonuses
UNION ALL
SELECT 'shop_histories' AS table_name, 'data' AS column_name, count(data) AS present, count(*) FILTER (WHERE data IS NOT NULL AND NOT coalesce((CASE WHEN json_valid(data) THEN json_type(data) IN ('OBJECT', 'ARRAY') AND NOT regexp_matches(data, '^\s|\s$') ELSE false END), false)) AS unreadable FROM shop_histories
UNION ALL
SELECT 'validator_results' AS table_name, 'computed_attrs' AS column_name, count(computed_attrs) AS present, count(*) FILTER (WHERE computed_attrs IS NOT NULL AND NOT coalesce((CASE WHEN json_valid(computed_attrs) THEN json_type(computed_attrs) IN ('OBJECT', 'ARRAY') AND NOT regexp_matches(computed_attrs, '^\s|\s$') ELSE false END), false)) AS unreadable FROM validator_results
UNION ALL
SELECT 'card_trn_totals' AS table_name, 'TRN_AMT' AS column_name, count(TRN_AMT) AS present, count(*) FILTER (WHERE TRN_AMT IS NOT NULL AND (CASE WHEN regexp_full_match(replace(TRN_AMT, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(replace(TRN_AMT, ',', '.') AS DECIMAL(38,10)) END) IS NULL) AS unreadable FROM card_trn_totals
UNION ALL
SELECT 'card_trn_totals' AS table_name, 'TRN_COUNT' AS column_name, count(TRN_COUNT) AS present, count(*) FILTER (WHERE TRN_COUNT IS NOT NULL AND (CASE WHEN regexp_full_match(TRN_COUNT, '-?[0-9]+') THEN TRY_CAST(TRN_COUNT AS BIGINT) END) IS NULL) AS unreadable FROM card_trn_totals
UNION ALL
SELECT 'account_balances' AS table_name, 'CA_BAL' AS column_name, count(CA_BAL) AS present, count(*) FILTER (WHERE CA_BAL IS NOT NULL AND (CASE WHEN regexp_full_match(replace(CA_BAL, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(replace(CA_BAL, ',', '.') AS DECIMAL(38,10)) END) IS NULL) AS unreadable FROM account_balances
UNION ALL
SELECT 'debit_cards' AS table_name, 'CARD_EXPIRY_DATE' AS column_name, count(CARD_EXPIRY_DATE) AS present, count(*) FILTER (WHERE CARD_EXPIRY_DATE IS NOT NULL AND (CASE WHEN regexp_full_match(CARD_EXPIRY_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(CARD_EXPIRY_DATE AS DATE) END) IS NULL) AS unreadable FROM debit_cards
