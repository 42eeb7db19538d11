SELECT document_date::VARCHAR AS slot_01, posting_date::VARCHAR AS slot_02, document_number AS slot_03,
       user_name AS slot_04, NULL::VARCHAR AS slot_05, material AS slot_06, NULL::VARCHAR AS slot_07,
       customer AS slot_08, credit_control_area AS slot_09, posting_key AS slot_10, NULL::VARCHAR AS slot_11,
       NULL::VARCHAR AS slot_12, amount::VARCHAR AS slot_13, NULL::VARCHAR AS slot_14, NULL::VARCHAR AS slot_15,
       line_text AS slot_16, NULL::VARCHAR AS slot_17, profit_center AS slot_18, gl_account AS slot_19,
       reversed_with AS slot_20, debit_or_credit AS slot_21, NULL::VARCHAR AS slot_22, NULL::VARCHAR AS slot_23,
       NULL::VARCHAR AS slot_24, NULL::VARCHAR AS slot_25, cost_center AS slot_26, plant AS slot_27,
       company AS slot_28, fiscal_period AS slot_29, clearing_date::VARCHAR AS slot_30, vendor AS slot_31
FROM gl_lines
