WITH d AS (SELECT DISTINCT CARD_NUM, UNI_PT_KEY, CARD_SEGMENT, CARD_EXPIRY_DATE FROM debit_cards WHERE CARD_NUM IS NOT NULL),
k AS (SELECT DISTINCT CARD_NUM, UNI_PT_KEY, CARD_SEGMENT, CARD_EXPIRY_DATE FROM credit_cards
      WHERE CARD_NUM IS NOT NULL AND CARD_NUM NOT IN (SELECT CARD_NUM FROM d)),
c AS (SELECT *, CASE WHEN regexp_full_match(CARD_EXPIRY_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(CARD_EXPIRY_DATE AS DATE) END AS e
      FROM (SELECT * FROM d UNION ALL SELECT * FROM k))
SELECT CARD_NUM, UNI_PT_KEY,
       CASE WHEN CARD_SEGMENT IN ('MC_Retail Standard', 'MC_Retail Gold', 'MC_Retail Maestro', 'MC_Retail Other',
                                  'MC_Business Standard', 'MC_Business Gold', 'MC_Business Other') THEN
            CASE WHEN e < DATE '2021-07-01' THEN '5' WHEN e < DATE '2022-01-01' THEN '1' WHEN e < DATE '2022-10-01' THEN '2'
                 WHEN e < DATE '2024-07-01' THEN '3' WHEN e < DATE '2025-04-01' THEN '4' ELSE '0' END
            ELSE '0' END AS WAVE
FROM c
