SELECT BRAND_ID, ITEM_BARCODE, CPG, BRAND_CD, BRAND_NM, CATEGORY_CD, CATEGORY_NM, TOP_BRAND_IND FROM (
  SELECT *, row_number() OVER (PARTITION BY ITEM_BARCODE ORDER BY BRAND_ID) AS rn FROM B WHERE ITEM_BARCODE IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT BRAND_ID, ITEM_BARCODE, CPG, BRAND_CD, BRAND_NM, CATEGORY_CD, CATEGORY_NM, TOP_BRAND_IND FROM B WHERE ITEM_BARCODE IS NULL
