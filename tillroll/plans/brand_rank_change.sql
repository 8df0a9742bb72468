WITH K AS (SELECT *, CAST(date_trunc('month', SCAN_UTC_TMS) AS DATE) AS MNTH_DT, ITEM_FINAL_PRICE * PURCH_QTY AS SPEND FROM D WHERE BRAND_NM IS NOT NULL),
R AS (
  SELECT MNTH_DT, BRAND_NM, RECEIPT_CNT,
         row_number() OVER (PARTITION BY MNTH_DT ORDER BY RECEIPT_CNT DESC, BRAND_NM) AS RANK
  FROM (SELECT MNTH_DT, BRAND_NM, count(DISTINCT RECEIPT_ID) AS RECEIPT_CNT FROM K GROUP BY 1, 2)
)
SELECT R.MNTH_DT, R.BRAND_NM, R.RECEIPT_CNT, CAST(R.RANK AS INTEGER) AS RANK, CAST(P.RANK AS INTEGER) AS PREV_RANK,
       CAST(P.RANK - R.RANK AS INTEGER) AS RANK_CHANGE
FROM R LEFT JOIN R P ON P.BRAND_NM = R.BRAND_NM AND P.MNTH_DT = CAST(R.MNTH_DT - INTERVAL 1 MONTH AS DATE)
WHERE R.RANK <= 5 ORDER BY R.MNTH_DT DESC, R.RANK
