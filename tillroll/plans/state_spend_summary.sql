SELECT trim(U1.STATE_CD, ' ') AS STATE_CD, count(*) AS RECEIPT_CNT, count(DISTINCT LV.USER_ID) AS USER_CNT,
       CAST(sum(LV.TTL_SPENT_AMT) AS DECIMAL(28,2)) AS TTL_SPENT
FROM LV LEFT JOIN U1 ON LV.USER_ID = U1.USER_ID GROUP BY 1
