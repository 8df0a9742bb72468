WITH CL AS (
  SELECT DISTINCT L.* FROM L JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) W
    ON L.RECEIPT_ID = W.RECEIPT_ID AND L.MODIFY_UTC_TMS = W.M
),
RB AS (SELECT ITEM_BARCODE, arg_min(struct_pack(x := BRAND_NM), BRAND_ID).x AS BRAND_NM FROM B WHERE ITEM_BARCODE IS NOT NULL GROUP BY ITEM_BARCODE),
P AS (SELECT DISTINCT BRAND_NM, USER_ID, CAST(SCAN_UTC_TMS AS DATE) AS DAY FROM CL JOIN RB USING (ITEM_BARCODE) WHERE USER_ID IS NOT NULL AND BRAND_NM IS NOT NULL),
G AS (SELECT BRAND_NM, DAY - lag(DAY) OVER (PARTITION BY BRAND_NM, USER_ID ORDER BY DAY) AS GAP FROM P),
BUYERS AS (SELECT BRAND_NM, USER_ID, count(*) AS N FROM P GROUP BY 1, 2)
SELECT BUYERS.BRAND_NM, count(*) AS BUYER_CNT, CAST(sum(N) AS BIGINT) AS PURCHASE_CNT, count(*) FILTER (N > 1) AS REPEAT_BUYER_CNT,
       count(*) FILTER (N > 1) / count(*) AS REPEAT_RATE,
       CAST((SELECT median(GAP) FROM G WHERE G.BRAND_NM = BUYERS.BRAND_NM) AS DOUBLE) AS MEDIAN_GAP_DAYS
FROM BUYERS GROUP BY BUYERS.BRAND_NM
