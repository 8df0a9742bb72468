SELECT RECEIPT_STATUS, FETCH_REVIEW_NEED_RSN, count(*) AS LINE_CNT, count(DISTINCT RECEIPT_ID) AS RECEIPT_CNT
FROM L WHERE FETCH_REVIEW_NEED_IND = 'Y' GROUP BY 1, 2
