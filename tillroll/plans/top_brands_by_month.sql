WITH M AS (
  SELECT CAST(date_trunc('month', SCAN_UTC_TMS) AS DATE) AS MNTH_DT, BRAND_NM,
         CAST(sum(ITEM_FINAL_PRICE * PURCH_QTY) AS DECIMAL(34,2)) AS TTL_SPEND
  FROM D WHERE BRAND_NM IS NOT NULL GROUP BY 1, 2
)
SELECT MNTH_DT, BRAND_NM, TTL_SPEND FROM (
  SELECT *, row_number() OVER (PARTITION BY MNTH_DT ORDER BY TTL_SPEND DESC NULLS LAST, BRAND_NM) AS rn FROM M
) WHERE rn <= 5
ORDER BY MNTH_DT DESC, TTL_SPEND DESC NULLS LAST, BRAND_NM
