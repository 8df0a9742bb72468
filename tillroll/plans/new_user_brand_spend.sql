SELECT D.BRAND_NM, CAST(sum(D.ITEM_FINAL_PRICE * D.PURCH_QTY) AS DECIMAL(34,2)) AS TTL_SPEND
FROM D JOIN U ON D.USER_ID = U.USER_ID
WHERE D.BRAND_NM IS NOT NULL AND CAST(U.CREATE_UTC_TMS AS DATE) > DATE '2021-04-01' - INTERVAL 6 MONTH
GROUP BY D.BRAND_NM ORDER BY TTL_SPEND DESC NULLS LAST, D.BRAND_NM
