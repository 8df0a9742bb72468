WITH J AS (SELECT L.*, B.BRAND_ID, B.CPG, B.TOP_BRAND_IND, CAST(date_trunc('month', L.SCAN_UTC_TMS) AS DATE) AS MNTH_DT, L.ITEM_FINAL_PRICE * L.PURCH_QTY AS SPEND FROM L JOIN B ON L.ITEM_BARCODE = B.ITEM_BARCODE),
A AS (
  SELECT MNTH_DT, CAST(coalesce(sum(SPEND), 0) AS DECIMAL(34,2)) AS KNOWN_SPEND,
         CAST(coalesce(sum(CASE WHEN TOP_BRAND_IND = 'Y' THEN SPEND END), 0) AS DECIMAL(34,2)) AS TOP_SPEND
  FROM J GROUP BY 1
)
SELECT MNTH_DT, KNOWN_SPEND, TOP_SPEND,
       CASE WHEN KNOWN_SPEND <> 0 THEN CAST(TOP_SPEND AS DOUBLE) / CAST(KNOWN_SPEND AS DOUBLE) END AS TOP_SHARE
FROM A
