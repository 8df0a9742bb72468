SELECT USER_ID, count(*) AS RECORD_CNT FROM U GROUP BY USER_ID HAVING count(*) > 1
