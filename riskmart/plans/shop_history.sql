WITH h AS (
  SELECT customer_id, transaction_count, cashless_count,
         (CASE WHEN json_valid(data) AND json_type(data, '$.transaction_history.total_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(data, '$.transaction_history.total_price') AS DECIMAL(10,2)) END) AS spend,
         (CASE WHEN regexp_full_match((CASE WHEN json_valid(data) AND json_type(data, '$.transaction_history.earliest_transaction') = 'VARCHAR' THEN json_extract_string(data, '$.transaction_history.earliest_transaction') END), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST((CASE WHEN json_valid(data) AND json_type(data, '$.transaction_history.earliest_transaction') = 'VARCHAR' THEN json_extract_string(data, '$.transaction_history.earliest_transaction') END) AS DATE) END) AS e,
         (CASE WHEN regexp_full_match((CASE WHEN json_valid(data) AND json_type(data, '$.transaction_history.latest_transaction') = 'VARCHAR' THEN json_extract_string(data, '$.transaction_history.latest_transaction') END), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST((CASE WHEN json_valid(data) AND json_type(data, '$.transaction_history.latest_transaction') = 'VARCHAR' THEN json_extract_string(data, '$.transaction_history.latest_transaction') END) AS DATE) END) AS l
  FROM shop_histories WHERE contains(data, 'latest_transaction'))
SELECT customer_id, sum(transaction_count)::BIGINT AS transaction_count, sum(cashless_count)::BIGINT AS cashless_count,
       sum(spend)::DECIMAL(20,2) AS total_spending, min(e) AS earliest_transaction, max(l) AS latest_transaction,
       CASE WHEN sum(spend) > 0 THEN 'existing' ELSE 'new' END AS eshop_cust_type
FROM h GROUP BY customer_id
