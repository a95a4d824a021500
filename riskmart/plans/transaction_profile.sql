WITH t AS (
  SELECT CARD_NUM, TRN_TP,
         CASE WHEN regexp_full_match(TRN_COUNT, '-?[0-9]+') THEN TRY_CAST(TRN_COUNT AS BIGINT) END AS n,
         CASE WHEN regexp_full_match(replace(TRN_AMT, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN round_even(TRY_CAST(replace(TRN_AMT, ',', '.') AS DECIMAL(38,10)), 2) END AS a
  FROM card_trn_totals),
g AS (
  SELECT CARD_NUM,
         sum(n) AS tn, sum(a) AS ta,
         sum(n) FILTER (WHERE TRN_TP = '01_pos_trn') AS pn, sum(a) FILTER (WHERE TRN_TP = '01_pos_trn') AS pa,
         sum(n) FILTER (WHERE TRN_TP = '02_atm_trn') AS an, sum(a) FILTER (WHERE TRN_TP = '02_atm_trn') AS aa,
         sum(n) FILTER (WHERE TRN_TP = '03_net_trn') AS nn, sum(a) FILTER (WHERE TRN_TP = '03_net_trn') AS na,
         sum(n) FILTER (WHERE TRN_TP = '04_order_trn') AS on_, sum(a) FILTER (WHERE TRN_TP = '04_order_trn') AS oa
  FROM t GROUP BY CARD_NUM),
c AS (SELECT DISTINCT CARD_NUM FROM debit_cards WHERE CARD_NUM IS NOT NULL)
SELECT c.CARD_NUM,
       coalesce(tn, 0)::BIGINT AS TOTAL_TRN_COUNT, coalesce(trunc(ta)::DECIMAL(38,0)::VARCHAR, '0') AS TOTAL_TRN_AMT,
       coalesce(pn, 0)::BIGINT AS POS_TRN_COUNT, coalesce(trunc(pa)::DECIMAL(38,0)::VARCHAR, '0') AS POS_TRN_AMT,
       coalesce(an, 0)::BIGINT AS ATM_TRN_COUNT, coalesce(trunc(aa)::DECIMAL(38,0)::VARCHAR, '0') AS ATM_TRN_AMT,
       coalesce(nn, 0)::BIGINT AS NET_TRN_COUNT, coalesce(trunc(na)::DECIMAL(38,0)::VARCHAR, '0') AS NET_TRN_AMT,
       coalesce(on_, 0)::BIGINT AS ORDER_TRN_COUNT, coalesce(trunc(oa)::DECIMAL(38,0)::VARCHAR, '0') AS ORDER_TRN_AMT
FROM c LEFT JOIN g USING (CARD_NUM)
