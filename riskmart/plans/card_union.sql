SELECT UNI_PT_KEY, CIF, CARD_CLASS_CODE, CARD_NUM, PRODUCT, PRIMARY_ACCOUNT, CARD_SEGMENT, CARD_BIN, CARD_RANGE,
       EMBLEM_ID, ACCOUNT_OPEN_DATE, CARD_ISSUE_DATE, CARD_EXPIRY_DATE, CARD_ACTIVATION_DATE, FIRST_TRN_DATE,
       CARD_ACT_FLAG, IS_CARD_WITH_TOKEN,
       NULL::VARCHAR AS PRODUCT_TP, NULL::VARCHAR AS TOTAL_TRN_COUNT, NULL::VARCHAR AS TOTAL_TRN_AMT,
       NULL::VARCHAR AS CURRENT_BALANCE, NULL::VARCHAR AS CARD_ACC_ID, NULL::VARCHAR AS CONTR_NUM,
       NULL::VARCHAR AS ZIP, NULL::VARCHAR AS STREET_NAME, NULL::VARCHAR AS STREET_NUM, NULL::VARCHAR AS CITY_NAME
FROM debit_cards
UNION ALL
SELECT UNI_PT_KEY, CIF, CARD_CLASS_CODE, CARD_NUM, PRODUCT, NULL, CARD_SEGMENT, NULL, NULL,
       NULL, ACCOUNT_OPEN_DATE, CARD_ISSUE_DATE, CARD_EXPIRY_DATE, CARD_ACTIVATION_DATE, FIRST_TRN_DATE,
       NULL, NULL,
       PRODUCT_TP, TOTAL_TRN_COUNT, TOTAL_TRN_AMT, CURRENT_BALANCE, CARD_ACC_ID, CONTR_NUM,
       ZIP, STREET_NAME, STREET_NUM, CITY_NAME
FROM credit_cards
