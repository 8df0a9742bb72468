SELECT RECEIPT_ID, RECEIPT_STATUS, CASE WHEN ITEM_CNT IS NULL THEN 'NULL' ELSE 'EMPTY' END AS LIST_STATE,
       TTL_SPENT_AMT, SCAN_UTC_TMS
FROM H WHERE ITEM_CNT IS NULL OR ITEM_CNT = 0
