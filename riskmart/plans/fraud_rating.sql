SELECT customer_id, fraud_score AS fraud_PD, (CASE WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) < 0.0362794291 THEN 'A'
            WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) < 0.0738265435 THEN 'B'
            WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) < 0.12 THEN 'C'
            WHEN (CASE WHEN regexp_full_match(trim(fraud_score), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)) END) <= 1 THEN 'D' END) AS fraud_rating FROM credit_bonuses
