SELECT ITEM_BARCODE, count(DISTINCT BRAND_ID) AS BRAND_CNT FROM B GROUP BY ITEM_BARCODE HAVING count(DISTINCT BRAND_ID) > 1
