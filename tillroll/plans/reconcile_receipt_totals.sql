WITH T AS (
  SELECT RECEIPT_ID, CAST(sum(PURCH_QTY) AS BIGINT) AS PURCH_QTY,
         CAST(sum(PURCH_QTY * ITEM_FINAL_PRICE) AS DECIMAL(34,2)) AS TTL_PAID,
         CAST(sum(ITEM_PTS_EARN_QTY) AS DECIMAL(28,2)) AS PTS_EARN
  FROM D GROUP BY RECEIPT_ID
),
J AS (SELECT S.*, T.PURCH_QTY, T.TTL_PAID, T.PTS_EARN FROM S LEFT JOIN T ON S.RECEIPT_ID = T.RECEIPT_ID)
SELECT RECEIPT_ID, TTL_PURCH_ITEM_QTY, PURCH_QTY, TTL_SPENT_AMT, TTL_PAID, TTL_PTS_EARN_QTY, PTS_EARN, RECEIPT_STATUS FROM J
WHERE TTL_PURCH_ITEM_QTY <> PURCH_QTY OR TTL_SPENT_AMT <> TTL_PAID OR TTL_PTS_EARN_QTY <> PTS_EARN
