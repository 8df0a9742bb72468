SELECT CAST(date_trunc('month', SCAN_UTC_TMS) AS DATE) AS MNTH_DT, RECEIPT_STATUS, count(*) AS RECEIPT_CNT,
       CAST(sum(TTL_SPENT_AMT) AS DECIMAL(28,2)) AS TTL_SPENT, CAST(round(avg(TTL_SPENT_AMT), 6) AS DECIMAL(22,6)) AS AVG_SPENT,
       CAST(sum(TTL_PURCH_ITEM_QTY) AS BIGINT) AS TTL_ITEMS
FROM LV GROUP BY 1, 2
