WITH acc AS (SELECT DISTINCT trunc((CASE WHEN regexp_full_match(SRC_ID, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(SRC_ID AS DECIMAL(38,10)) END))::DECIMAL(38,0)::VARCHAR AS a FROM account_balances WHERE (CASE WHEN regexp_full_match(SRC_ID, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(SRC_ID AS DECIMAL(38,10)) END) IS NOT NULL),
tc AS (SELECT DISTINCT CARD_NUM FROM card_trn_totals WHERE CARD_NUM IS NOT NULL)
SELECT (SELECT count(*) FROM debit_cards) AS card_rows,
       (SELECT count(DISTINCT CARD_NUM) FROM debit_cards) AS cards,
       (SELECT count(DISTINCT UNI_PT_KEY) FROM debit_cards) AS parties,
       (SELECT count(DISTINCT CIF) FROM debit_cards) AS cifs,
       (SELECT count(*) FROM debit_cards WHERE PRIMARY_ACCOUNT IN (SELECT a FROM acc)) AS balance_matched,
       (SELECT count(*) FROM debit_cards WHERE PRIMARY_ACCOUNT IS NULL OR PRIMARY_ACCOUNT NOT IN (SELECT a FROM acc)) AS balance_unmatched,
       (SELECT count(*) FROM debit_cards WHERE CARD_NUM IN (SELECT CARD_NUM FROM tc)) AS trn_matched,
       (SELECT count(*) FROM card_trn_totals WHERE TRN_AMT IS NOT NULL AND (CASE WHEN regexp_full_match(replace(TRN_AMT, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(replace(TRN_AMT, ',', '.') AS DECIMAL(38,10)) END) IS NULL) AS bad_amounts,
       (SELECT count(*) FROM account_balances WHERE CA_BAL IS NOT NULL AND (CASE WHEN regexp_full_match(replace(CA_BAL, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(replace(CA_BAL, ',', '.') AS DECIMAL(38,10)) END) IS NULL) AS bad_balances
