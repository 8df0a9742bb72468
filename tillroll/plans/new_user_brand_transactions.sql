SELECT D.BRAND_NM, count(DISTINCT D.RECEIPT_ID) AS TRANS_CNT
FROM D JOIN U ON D.USER_ID = U.USER_ID
WHERE D.BRAND_NM IS NOT NULL AND CAST(U.CREATE_UTC_TMS AS DATE) > DATE '2021-04-01' - INTERVAL 6 MONTH
GROUP BY D.BRAND_NM ORDER BY TRANS_CNT DESC, D.BRAND_NM
