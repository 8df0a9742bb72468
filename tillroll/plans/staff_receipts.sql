SELECT RECEIPT_ID, USER_ID, RECEIPT_STATUS, TTL_SPENT_AMT, SCAN_UTC_TMS FROM S
WHERE USER_ID IN (SELECT USER_ID FROM U WHERE ROLE = 'STAFF')
