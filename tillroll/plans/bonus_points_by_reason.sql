SELECT TTL_BONUS_PTS_EARN_RSN, count(*) AS RECEIPT_CNT, CAST(sum(TTL_BONUS_PTS_EARN_QTY) AS BIGINT) AS TTL_BONUS_PTS,
       count(DISTINCT USER_ID) AS USER_CNT
FROM LV WHERE TTL_BONUS_PTS_EARN_RSN IS NOT NULL GROUP BY 1
