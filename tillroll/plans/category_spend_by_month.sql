SELECT CAST(date_trunc('month', SCAN_UTC_TMS) AS DATE) AS MNTH_DT, CATEGORY_NM, count(*) AS LINE_CNT,
       CAST(sum(ITEM_FINAL_PRICE * PURCH_QTY) AS DECIMAL(34,2)) AS TTL_SPEND
FROM D GROUP BY 1, 2
