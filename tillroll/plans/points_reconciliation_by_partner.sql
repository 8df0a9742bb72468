WITH CL AS (
  SELECT DISTINCT L.* FROM L JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) W
    ON L.RECEIPT_ID = W.RECEIPT_ID AND L.MODIFY_UTC_TMS = W.M
),
R AS (SELECT RECEIPT_ID, max(TTL_PTS_EARN_QTY) AS HEAD, sum(ITEM_PTS_EARN_QTY) AS BODY FROM CL GROUP BY 1),
N AS (SELECT PTS_PAYER_ID AS P, REWARD_PROD_PARTNER_ID AS Q, count(*) AS C, sum(ITEM_PTS_EARN_QTY) AS S FROM CL GROUP BY 1, 2),
M AS (SELECT DISTINCT RECEIPT_ID, PTS_PAYER_ID AS P, REWARD_PROD_PARTNER_ID AS Q FROM CL),
V AS (
  SELECT P, Q, count(*) AS C, count(HEAD + BODY) AS K, count(*) FILTER (HEAD <> BODY) AS X,
         sum(HEAD) FILTER (BODY IS NOT NULL) AS H2, sum(BODY) FILTER (HEAD IS NOT NULL) AS B2
  FROM M JOIN R USING (RECEIPT_ID) GROUP BY 1, 2
)
SELECT N.P AS PTS_PAYER_ID, N.Q AS REWARD_PROD_PARTNER_ID, N.C AS LINE_CNT, CAST(N.S AS DECIMAL(28,2)) AS LINE_PTS, V.C AS RECEIPT_CNT,
       K AS COMPARED_CNT, X AS MISMATCH_CNT, CAST(H2 AS DECIMAL(28,2)) AS HEADER_PTS, CAST(B2 AS DECIMAL(38,2)) AS RECEIPT_LINE_PTS
FROM N JOIN V ON N.P IS NOT DISTINCT FROM V.P AND N.Q IS NOT DISTINCT FROM V.Q
