SELECT CARD_NUM, TRN_TP, TRY_CAST(TRN_COUNT AS BIGINT) AS TRN_COUNT,
       round_even(TRY_CAST(replace(TRN_AMT, ',', '.') AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS TRN_AMT
FROM card_trn_totals
WHERE regexp_full_match(TRN_COUNT, '-?[0-9]+') AND regexp_full_match(replace(TRN_AMT, ',', '.'), '-?[0-9]+(\.[0-9]+)?')
