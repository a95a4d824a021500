WITH t AS (
  SELECT CARD_NUM, TRN_TP, CASE WHEN regexp_full_match(TRN_COUNT, '-?[0-9]+') THEN TRY_CAST(TRN_COUNT AS BIGINT) END AS n
  FROM card_trn_totals),
p AS (SELECT DISTINCT UNI_PT_KEY, CARD_NUM FROM debit_cards WHERE UNI_PT_KEY IS NOT NULL AND CARD_NUM IS NOT NULL),
s AS (
  SELECT p.UNI_PT_KEY, coalesce(sum(t.n), 0)::BIGINT AS total,
         coalesce(sum(t.n) FILTER (WHERE TRN_TP = '01_pos_trn'), 0) AS pos,
         coalesce(sum(t.n) FILTER (WHERE TRN_TP = '02_atm_trn'), 0) AS atm,
         coalesce(sum(t.n) FILTER (WHERE TRN_TP = '03_net_trn'), 0) AS net,
         coalesce(sum(t.n) FILTER (WHERE TRN_TP = '04_order_trn'), 0) AS ord
  FROM p LEFT JOIN t USING (CARD_NUM) GROUP BY p.UNI_PT_KEY)
SELECT UNI_PT_KEY, total,
       CASE WHEN total <> 0 THEN pos / total END AS pos_share, CASE WHEN total <> 0 THEN atm / total END AS atm_share,
       CASE WHEN total <> 0 THEN net / total END AS net_share, CASE WHEN total <> 0 THEN ord / total END AS order_share
FROM s
