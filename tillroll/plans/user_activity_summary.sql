SELECT LV.USER_ID, count(*) AS RECEIPT_CNT, min(SCAN_UTC_TMS) AS FIRST_SCAN_TMS, max(SCAN_UTC_TMS) AS LAST_SCAN_TMS,
       CAST(sum(TTL_SPENT_AMT) AS DECIMAL(28,2)) AS TTL_SPENT,
       CASE WHEN LV.USER_ID IN (SELECT USER_ID FROM U) THEN 'Y' ELSE 'N' END AS IS_KNOWN
FROM LV WHERE LV.USER_ID IS NOT NULL GROUP BY LV.USER_ID
