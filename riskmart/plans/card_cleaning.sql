WITH f AS (
  SELECT CARD_NUM, coalesce(ZIP, '0') AS zip, coalesce(CURRENT_BALANCE, '0') AS bal,
         coalesce(CARD_ACC_ID, '0') AS acc, coalesce(CONTR_NUM, '0') AS contr,
         coalesce(STREET_NUM, '0') AS STREET_NUM, coalesce(STREET_NAME, '0') AS STREET_NAME,
         coalesce(CITY_NAME, '0') AS CITY_NAME, coalesce(PRODUCT, '0') AS PRODUCT, coalesce(PRODUCT_TP, '0') AS PRODUCT_TP
  FROM credit_cards)
SELECT CARD_NUM,
       CASE WHEN regexp_full_match(trim(zip), '-?[0-9]+') THEN TRY_CAST(trim(zip) AS BIGINT) END AS ZIP,
       STREET_NUM, STREET_NAME, CITY_NAME, PRODUCT, PRODUCT_TP,
       CASE WHEN regexp_full_match(replace(bal, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN trunc(TRY_CAST(replace(bal, ',', '.') AS DECIMAL(38,10)))::BIGINT END AS CURRENT_BALANCE,
       CASE WHEN regexp_full_match(acc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN trunc(TRY_CAST(acc AS DECIMAL(38,10)))::DECIMAL(38,0)::VARCHAR END AS CARD_ACC_ID,
       CASE WHEN regexp_full_match(contr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN trunc(TRY_CAST(contr AS DECIMAL(38,10)))::DECIMAL(38,0)::VARCHAR END AS CONTR_NUM
FROM f
