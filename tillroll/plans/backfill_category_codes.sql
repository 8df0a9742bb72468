WITH K AS (SELECT CATEGORY_NM, min(CATEGORY_CD) AS CODE FROM B WHERE CATEGORY_NM IS NOT NULL AND CATEGORY_CD IS NOT NULL GROUP BY 1 HAVING count(DISTINCT CATEGORY_CD) = 1)
SELECT B.BRAND_ID, B.ITEM_BARCODE, B.CPG, B.BRAND_CD, B.BRAND_NM, coalesce(B.CATEGORY_CD, K.CODE) AS CATEGORY_CD, B.CATEGORY_NM, B.TOP_BRAND_IND FROM B LEFT JOIN K ON B.CATEGORY_NM = K.CATEGORY_NM
