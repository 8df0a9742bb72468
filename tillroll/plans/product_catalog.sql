WITH CL AS (
  SELECT DISTINCT L.* REPLACE (trim(L.ITEM_BARCODE, ' ') AS ITEM_BARCODE) FROM L
  JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) W ON L.RECEIPT_ID = W.RECEIPT_ID AND L.MODIFY_UTC_TMS = W.M
  WHERE trim(L.ITEM_BARCODE, ' ') <> ''
),
DESCRIBED AS (
  SELECT ITEM_BARCODE, nullif(regexp_replace(regexp_replace(ITEM_DESC, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'), '[\s\x0B\p{Z}]+', ' ', 'g'), '') AS D
  FROM CL
),
BEST_DESC AS (
  SELECT ITEM_BARCODE, D FROM DESCRIBED WHERE D <> 'ITEM NOT FOUND' GROUP BY ITEM_BARCODE, D
  QUALIFY row_number() OVER (PARTITION BY ITEM_BARCODE ORDER BY count(*) DESC, D) = 1
),
OWN AS (SELECT trim(ITEM_BARCODE, ' ') AS ITEM_BARCODE, min(BRAND_ID) AS BRAND_ID FROM B WHERE ITEM_BARCODE IS NOT NULL GROUP BY 1),
NAMES AS (
  SELECT DISTINCT BRAND_ID, regexp_replace(N, '[^\p{L}\p{N}]+', '', 'g') AS N
  FROM (SELECT BRAND_ID, BRAND_CD AS N FROM B UNION ALL SELECT BRAND_ID, BRAND_NM FROM B)
),
CODED AS (
  SELECT CL.ITEM_BARCODE, NAMES.BRAND_ID FROM CL JOIN NAMES ON NAMES.N <> '' AND NAMES.N = regexp_replace(CL.BRAND_CD, '[^\p{L}\p{N}]+', '', 'g')
  WHERE CL.ITEM_BARCODE NOT IN (SELECT ITEM_BARCODE FROM OWN)
  GROUP BY CL.ITEM_BARCODE, NAMES.BRAND_ID
  QUALIFY row_number() OVER (PARTITION BY CL.ITEM_BARCODE ORDER BY count(*) DESC, NAMES.BRAND_ID) = 1
),
FOUND AS (SELECT *, 'BARCODE' AS SRC FROM OWN UNION ALL SELECT *, 'CODE' FROM CODED)
SELECT CL.ITEM_BARCODE, any_value(BEST_DESC.D) AS ITEM_DESC, any_value(FOUND.BRAND_ID) AS BRAND_ID, any_value(B.BRAND_NM) AS BRAND_NM,
       any_value(B.CATEGORY_NM) AS CATEGORY_NM, any_value(FOUND.SRC) AS BRAND_SRC, min(CL.ITEM_FINAL_PRICE) AS MIN_PRICE, max(CL.ITEM_FINAL_PRICE) AS MAX_PRICE,
       count(*) AS LINE_CNT, count(DISTINCT CL.RECEIPT_ID) AS RECEIPT_CNT, min(CL.SCAN_UTC_TMS) AS FIRST_SCAN_TMS, max(CL.SCAN_UTC_TMS) AS LAST_SCAN_TMS
FROM CL LEFT JOIN BEST_DESC USING (ITEM_BARCODE) LEFT JOIN FOUND USING (ITEM_BARCODE) LEFT JOIN B ON B.BRAND_ID = FOUND.BRAND_ID
GROUP BY CL.ITEM_BARCODE
