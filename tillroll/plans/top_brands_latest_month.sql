WITH K AS (SELECT *, CAST(date_trunc('month', SCAN_UTC_TMS) AS DATE) AS MNTH_DT, ITEM_FINAL_PRICE * PURCH_QTY AS SPEND FROM D WHERE BRAND_NM IS NOT NULL),
P AS (
  SELECT MNTH_DT, BRAND_NM, count(DISTINCT RECEIPT_ID) AS RECEIPT_CNT, CAST(sum(PURCH_QTY) AS BIGINT) AS UNITS,
         CAST(sum(SPEND) AS DECIMAL(34,2)) AS TTL_SPEND
  FROM K WHERE MNTH_DT = (SELECT max(MNTH_DT) FROM K) GROUP BY 1, 2
)
SELECT MNTH_DT, CAST(RANK AS INTEGER) AS RANK, BRAND_NM, RECEIPT_CNT, UNITS, TTL_SPEND FROM (
  SELECT *, row_number() OVER (ORDER BY RECEIPT_CNT DESC NULLS LAST, TTL_SPEND DESC NULLS LAST, BRAND_NM) AS RANK FROM P
) WHERE RANK <= 5 ORDER BY RANK
