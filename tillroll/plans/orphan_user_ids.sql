SELECT USER_ID, count(DISTINCT RECEIPT_ID) AS RECEIPT_CNT FROM S
WHERE USER_ID IS NOT NULL AND USER_ID NOT IN (SELECT USER_ID FROM U WHERE USER_ID IS NOT NULL) GROUP BY USER_ID
