SELECT *, CASE WHEN BOTH_SET_CNT > 0 THEN CAST(EQUAL_CNT AS DOUBLE) / BOTH_SET_CNT END AS EQUAL_FRAC FROM (
SELECT 'BRAND_CD=ITEM_BARCODE' AS PAIR_NAME, count(*) FILTER (WHERE BRAND_CD IS NOT NULL AND ITEM_BARCODE IS NOT NULL) AS BOTH_SET_CNT,
       count(*) FILTER (WHERE BRAND_CD = ITEM_BARCODE) AS EQUAL_CNT FROM B
UNION ALL
SELECT 'ITEM_DISCNT_PRICE=ITEM_PRICE' AS PAIR_NAME, count(*) FILTER (WHERE ITEM_DISCNT_PRICE IS NOT NULL AND ITEM_PRICE IS NOT NULL) AS BOTH_SET_CNT,
       count(*) FILTER (WHERE ITEM_DISCNT_PRICE = ITEM_PRICE) AS EQUAL_CNT FROM L
UNION ALL
SELECT 'PRICE_AFTER_COUPON=ITEM_PRICE' AS PAIR_NAME, count(*) FILTER (WHERE PRICE_AFTER_COUPON IS NOT NULL AND ITEM_PRICE IS NOT NULL) AS BOTH_SET_CNT,
       count(*) FILTER (WHERE PRICE_AFTER_COUPON = ITEM_PRICE) AS EQUAL_CNT FROM L
UNION ALL
SELECT 'ITEM_NBR_TXT=ITEM_BARCODE' AS PAIR_NAME, count(*) FILTER (WHERE ITEM_NBR_TXT IS NOT NULL AND ITEM_BARCODE IS NOT NULL) AS BOTH_SET_CNT,
       count(*) FILTER (WHERE ITEM_NBR_TXT = ITEM_BARCODE) AS EQUAL_CNT FROM L
)
