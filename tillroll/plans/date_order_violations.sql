SELECT RECEIPT_ID, 'PURCHASE_AFTER_SCAN' AS RULE, PURCH_UTC_TMS AS FIRST_TMS, SCAN_UTC_TMS AS SECOND_TMS FROM H WHERE PURCH_UTC_TMS > SCAN_UTC_TMS
UNION ALL
SELECT RECEIPT_ID, 'FINISH_BEFORE_SCAN', FINISH_UTC_TMS, SCAN_UTC_TMS FROM H WHERE FINISH_UTC_TMS < SCAN_UTC_TMS
UNION ALL
SELECT RECEIPT_ID, 'MODIFY_BEFORE_CREATE', MODIFY_UTC_TMS, EVENT_CREATE_UTC_TMS FROM H WHERE MODIFY_UTC_TMS < EVENT_CREATE_UTC_TMS
