SELECT CAST(SCAN_UTC_TMS AS DATE) AS SCAN_DT, count(*) AS RECEIPT_CNT, count(DISTINCT USER_ID) AS USER_CNT,
       CAST(sum(TTL_SPENT_AMT) AS DECIMAL(28,2)) AS TTL_SPENT_AMT
FROM LV GROUP BY 1
