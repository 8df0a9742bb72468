SELECT ITEM_BARCODE, count(*) AS LINE_CNT, count(DISTINCT RECEIPT_ID) AS RECEIPT_CNT FROM L
WHERE ITEM_BARCODE IS NOT NULL AND ITEM_BARCODE NOT IN (SELECT ITEM_BARCODE FROM B WHERE ITEM_BARCODE IS NOT NULL)
GROUP BY ITEM_BARCODE
