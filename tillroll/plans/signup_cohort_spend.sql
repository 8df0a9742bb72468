SELECT CAST(date_trunc('month', U1.CREATE_UTC_TMS) AS DATE) AS COHORT_MNTH,
       CAST(date_trunc('month', LV.SCAN_UTC_TMS) AS DATE) AS SCAN_MNTH,
       count(DISTINCT LV.USER_ID) AS USER_CNT, count(*) AS RECEIPT_CNT, CAST(sum(LV.TTL_SPENT_AMT) AS DECIMAL(28,2)) AS TTL_SPENT
FROM LV JOIN U1 ON LV.USER_ID = U1.USER_ID GROUP BY 1, 2
