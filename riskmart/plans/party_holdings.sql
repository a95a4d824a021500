WITH rows AS (
  SELECT UNI_PT_KEY, CARD_NUM, CARD_CLASS_CODE FROM debit_cards
  UNION ALL SELECT UNI_PT_KEY, CARD_NUM, CARD_CLASS_CODE FROM credit_cards)
SELECT UNI_PT_KEY,
       count(DISTINCT CARD_NUM) AS CARD_COUNT,
       count(DISTINCT CARD_CLASS_CODE)::VARCHAR AS CARD_CLASS_COUNT,
       count(DISTINCT CARD_NUM) FILTER (WHERE CARD_CLASS_CODE = 'DC')::VARCHAR AS CARD_COUNT_BY_CLASS_DC,
       count(DISTINCT CARD_NUM) FILTER (WHERE CARD_CLASS_CODE = 'CC')::VARCHAR AS CARD_COUNT_BY_CLASS_CC
FROM rows WHERE UNI_PT_KEY IS NOT NULL GROUP BY UNI_PT_KEY
