SELECT upper(_id) AS RECEIPT_ID, count(*) AS ROW_CNT, count(DISTINCT modifyDate) AS VERSION_CNT
FROM receipts GROUP BY 1 HAVING count(*) > 1
