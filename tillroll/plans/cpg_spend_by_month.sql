WITH J AS (SELECT L.*, B.BRAND_ID, B.CPG, B.TOP_BRAND_IND, CAST(date_trunc('month', L.SCAN_UTC_TMS) AS DATE) AS MNTH_DT, L.ITEM_FINAL_PRICE * L.PURCH_QTY AS SPEND FROM L JOIN B ON L.ITEM_BARCODE = B.ITEM_BARCODE)
SELECT MNTH_DT, CPG, CAST(sum(SPEND) AS DECIMAL(34,2)) AS TTL_SPEND, count(DISTINCT BRAND_ID) AS BRAND_CNT,
       count(DISTINCT RECEIPT_ID) AS RECEIPT_CNT
FROM J GROUP BY 1, 2
