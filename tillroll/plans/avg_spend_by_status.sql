SELECT RECEIPT_STATUS, CAST(round(avg(TTL_SPENT_AMT), 6) AS DECIMAL(22,6)) AS AVG_SPEND
FROM S WHERE RECEIPT_STATUS IN ('FINISHED', 'REJECTED') GROUP BY RECEIPT_STATUS
