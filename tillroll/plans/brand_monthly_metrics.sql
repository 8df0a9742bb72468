WITH K AS (SELECT *, CAST(date_trunc('month', SCAN_UTC_TMS) AS DATE) AS MNTH_DT, ITEM_FINAL_PRICE * PURCH_QTY AS SPEND FROM D WHERE BRAND_NM IS NOT NULL)
SELECT MNTH_DT, BRAND_NM, count(DISTINCT RECEIPT_ID) AS RECEIPT_CNT, count(*) AS LINE_CNT,
       CAST(sum(PURCH_QTY) AS BIGINT) AS UNITS, CAST(sum(SPEND) AS DECIMAL(34,2)) AS TTL_SPEND,
       count(DISTINCT USER_ID) AS USER_CNT
FROM K GROUP BY 1, 2
