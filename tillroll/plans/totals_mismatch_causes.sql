WITH FAN AS (SELECT ITEM_BARCODE, count(*) AS W FROM B WHERE ITEM_BARCODE IS NOT NULL GROUP BY 1),
CL AS (
  SELECT DISTINCT L.* FROM L JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) N
    ON L.RECEIPT_ID = N.RECEIPT_ID AND L.MODIFY_UTC_TMS = N.M
),
V AS (SELECT false AS RE, * FROM L UNION ALL SELECT true, * FROM CL),
F2 AS (SELECT unnest([false, true]) AS X),
C AS (SELECT A.X AS SH, B2.X AS DE, C2.X AS LI, D2.X AS LT FROM F2 A, F2 B2, F2 C2, F2 D2),
T AS (
  SELECT V.RECEIPT_ID, RE, SH, DE, LI, LT,
         CAST(sum(K * PURCH_QTY) AS DECIMAL(34,2)) AS QUANTITY,
         CAST(sum(K * (CASE WHEN LI THEN ITEM_PRICE ELSE ITEM_FINAL_PRICE END) * (CASE WHEN LT THEN 1 ELSE PURCH_QTY END)) AS DECIMAL(34,2)) AS SPEND,
         CAST(sum(K * ITEM_PTS_EARN_QTY) AS DECIMAL(34,2)) AS POINTS
  FROM (SELECT V.*, C.*, CASE WHEN DE AND DELETED_IND = 'Y' THEN NULL WHEN SH THEN 1 ELSE coalesce(W, 1) END AS K
        FROM V LEFT JOIN FAN ON V.ITEM_BARCODE = FAN.ITEM_BARCODE CROSS JOIN C) V
  GROUP BY ALL
),
M AS (
  SELECT T.* EXCLUDE (QUANTITY, SPEND, POINTS), false AS BO, 'QUANTITY' AS MEASURE, QUANTITY AS V FROM T WHERE NOT LI AND NOT LT
  UNION ALL SELECT T.* EXCLUDE (QUANTITY, SPEND, POINTS), false, 'SPEND', SPEND FROM T
  UNION ALL SELECT T.* EXCLUDE (QUANTITY, SPEND, POINTS), X, 'POINTS', POINTS FROM T, F2 WHERE NOT LI AND NOT LT
),
NAMED AS (
  SELECT RECEIPT_ID, MEASURE, BO, V,
         list_filter([CASE WHEN BO THEN 'BONUS' END, CASE WHEN DE THEN 'DELETED' END, CASE WHEN LT THEN 'LINE_TOTAL' END,
                      CASE WHEN LI THEN 'LIST_PRICE' END, CASE WHEN RE THEN 'REPEATED' END, CASE WHEN SH THEN 'SHARED_BARCODE' END], lambda x: x IS NOT NULL) AS NAMES
  FROM M
),
HEADS AS (
  SELECT row_number() OVER () AS N, * FROM (
    SELECT RECEIPT_ID, RECEIPT_STATUS, TTL_BONUS_PTS_EARN_QTY AS BONUS, 'QUANTITY' AS MEASURE, CAST(TTL_PURCH_ITEM_QTY AS DECIMAL(18,2)) AS HEADER_VALUE FROM S
    UNION ALL SELECT RECEIPT_ID, RECEIPT_STATUS, TTL_BONUS_PTS_EARN_QTY, 'SPEND', TTL_SPENT_AMT FROM S
    UNION ALL SELECT RECEIPT_ID, RECEIPT_STATUS, TTL_BONUS_PTS_EARN_QTY, 'POINTS', TTL_PTS_EARN_QTY FROM S)
),
J AS (
  SELECT HEADS.*, NAMES, V + CASE WHEN BO THEN coalesce(BONUS, 0) ELSE 0 END AS V
  FROM HEADS JOIN NAMED ON HEADS.RECEIPT_ID = NAMED.RECEIPT_ID AND HEADS.MEASURE = NAMED.MEASURE
)
SELECT any_value(RECEIPT_ID) AS RECEIPT_ID, any_value(RECEIPT_STATUS) AS RECEIPT_STATUS, any_value(MEASURE) AS MEASURE,
       any_value(HEADER_VALUE) AS HEADER_VALUE, any_value(V) FILTER (len(NAMES) = 0) AS LINE_VALUE,
       arg_min(array_to_string(NAMES, '+'), {'n': len(NAMES), 't': array_to_string(NAMES, '+')}) FILTER (V = HEADER_VALUE) AS CAUSES
FROM J GROUP BY N HAVING any_value(HEADER_VALUE) <> any_value(V) FILTER (len(NAMES) = 0)
