WITH CL AS (
  SELECT DISTINCT L.* FROM L JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) W
    ON L.RECEIPT_ID = W.RECEIPT_ID AND L.MODIFY_UTC_TMS = W.M
),
RB AS (SELECT ITEM_BARCODE, arg_min(struct_pack(x := BRAND_NM), BRAND_ID).x AS BRAND_NM FROM B WHERE ITEM_BARCODE IS NOT NULL GROUP BY ITEM_BARCODE),
P AS (SELECT DISTINCT RECEIPT_ID, BRAND_NM FROM CL JOIN RB USING (ITEM_BARCODE) WHERE BRAND_NM IS NOT NULL),
T AS (SELECT count(DISTINCT RECEIPT_ID) AS N FROM P),
SINGLE AS (SELECT BRAND_NM, count(*) AS C FROM P GROUP BY 1),
Q AS (SELECT X.BRAND_NM AS A, Y.BRAND_NM AS B2, count(*) AS C FROM P X JOIN P Y ON X.RECEIPT_ID = Y.RECEIPT_ID AND X.BRAND_NM < Y.BRAND_NM GROUP BY 1, 2)
SELECT A AS BRAND_NM_A, B2 AS BRAND_NM_B, Q.C AS RECEIPT_CNT, Q.C / N AS SUPPORT, Q.C / SA.C AS CONF_A_TO_B,
       Q.C / SB.C AS CONF_B_TO_A, Q.C * N / (SA.C * SB.C) AS LIFT
FROM Q JOIN SINGLE SA ON SA.BRAND_NM = A JOIN SINGLE SB ON SB.BRAND_NM = B2 CROSS JOIN T
