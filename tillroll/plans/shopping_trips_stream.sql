WITH G AS (
  SELECT *, CASE WHEN SCAN_UTC_TMS - lag(SCAN_UTC_TMS) OVER W <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS NEW
  FROM LV WHERE USER_ID IS NOT NULL WINDOW W AS (PARTITION BY USER_ID ORDER BY SCAN_UTC_TMS, RECEIPT_ID)
),
T AS (SELECT *, sum(NEW) OVER (PARTITION BY USER_ID ORDER BY SCAN_UTC_TMS, RECEIPT_ID ROWS UNBOUNDED PRECEDING) AS TRIP FROM G)
SELECT USER_ID, min(SCAN_UTC_TMS) AS TRIP_START_TMS, max(SCAN_UTC_TMS) AS TRIP_END_TMS, count(*) AS RECEIPT_CNT,
       CAST(sum(TTL_SPENT_AMT) AS DECIMAL(28,2)) AS TTL_SPENT_AMT
FROM T GROUP BY USER_ID, TRIP
