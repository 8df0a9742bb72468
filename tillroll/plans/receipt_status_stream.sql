SELECT RECEIPT_ID, RECEIPT_STATUS, MODIFY_UTC_TMS, FINISH_UTC_TMS, SCAN_UTC_TMS FROM LV
