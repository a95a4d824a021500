SELECT customer_id,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.main_items_price.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.main_items_price.value') AS DECIMAL(38,0)) END) AS main_items_price,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.isir_debtors_100m.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.isir_debtors_100m.value') AS DECIMAL(38,0)) END) AS isir_debtors_100m,
       (CASE WHEN json_valid(fraud_result) AND json_type(fraud_result, '$.email_domain_detail.value') = 'VARCHAR' THEN json_extract_string(fraud_result, '$.email_domain_detail.value') END) AS email_domain_detail,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.ua_pc_tabl_mob_bot.name') = 'VARCHAR' THEN json_extract_string(credit_result, '$.ua_pc_tabl_mob_bot.name') END) AS ua_pc_tabl_mob_bot,
       coalesce((CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.order_time.value') = 'VARCHAR' THEN json_extract_string(credit_result, '$.order_time.value') END), (CASE WHEN json_valid(fraud_result) AND json_type(fraud_result, '$.order_time.value') = 'VARCHAR' THEN json_extract_string(fraud_result, '$.order_time.value') END)) AS order_time,
       coalesce((CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.suspicious_surname_count.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.suspicious_surname_count.value') AS DECIMAL(38,0)) END), (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.suspicious_surname_cnt.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.suspicious_surname_cnt.value') AS DECIMAL(38,0)) END)) AS suspicious_surname_count,
       coalesce((CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.numbers_in_email_flag.value') = 'BOOLEAN' THEN json_extract_string(credit_result, '$.numbers_in_email_flag.value') = 'true' END), (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.numbers_in_email_sign.value') = 'BOOLEAN' THEN json_extract_string(credit_result, '$.numbers_in_email_sign.value') = 'true' END)) AS numbers_in_email_flag,
       coalesce((CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.capitalized_name.value') = 'BOOLEAN' THEN json_extract_string(credit_result, '$.capitalized_name.value') = 'true' END), (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.name_caps_case.value') = 'BOOLEAN' THEN json_extract_string(credit_result, '$.name_caps_case.value') = 'true' END)) AS capitalized_name,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.ld_name_email.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.ld_name_email.value') AS DECIMAL(38,0)) END) AS ld_name_email,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.isir_050m_cls050m05d.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.isir_050m_cls050m05d.value') AS DECIMAL(38,0)) END) AS isir_050m_cls050m05d,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.numbers_in_email_sign.value') = 'BOOLEAN' THEN json_extract_string(credit_result, '$.numbers_in_email_sign.value') = 'true' END) AS numbers_in_email_sign,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.name_caps_case.value') = 'BOOLEAN' THEN json_extract_string(credit_result, '$.name_caps_case.value') = 'true' END) AS name_caps_case,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.suspicious_surname_cnt.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.suspicious_surname_cnt.value') AS DECIMAL(38,0)) END) AS suspicious_surname_cnt,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.screen_resolution.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.screen_resolution.value') AS DECIMAL(38,0)) END) AS screen_resolution,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.main_items.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.main_items.value') AS DECIMAL(38,0)) END) AS main_items,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.amount_main_items.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.amount_main_items.value') AS DECIMAL(38,0)) END) AS amount_main_items,
       (CASE WHEN json_valid(fraud_result) AND json_type(fraud_result, '$.expencatg_category_first.value') = 'VARCHAR' THEN json_extract_string(fraud_result, '$.expencatg_category_first.value') END) AS expencatg_category_first,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.geoskoring_1.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.geoskoring_1.value') AS DECIMAL(38,0)) END) AS geoskoring_1,
       (CASE WHEN json_valid(fraud_result) AND json_type(fraud_result, '$.geoskoring_2.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(fraud_result, '$.geoskoring_2.value') AS DECIMAL(38,0)) END) AS geoskoring_2,
       (CASE WHEN json_valid(credit_result) AND json_type(credit_result, '$.cnt_order_0100m07d.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(credit_result, '$.cnt_order_0100m07d.value') AS DECIMAL(38,0)) END) AS cnt_order_0100m07d,
       credit_score AS credit_PD, category_slug AS credit_rating, fraud_score AS fraud_PD
FROM credit_bonuses
