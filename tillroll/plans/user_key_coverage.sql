WITH R AS (SELECT DISTINCT USER_ID FROM S WHERE USER_ID IS NOT NULL),
C AS (SELECT count(*) AS user_cnt, count(*) FILTER (WHERE USER_ID IN (SELECT USER_ID FROM U)) AS user_mtch_cnt FROM R)
SELECT user_cnt, user_mtch_cnt,
       CASE WHEN user_cnt > 0 THEN 1.0 - CAST(user_mtch_cnt AS DOUBLE) / CAST(user_cnt AS DOUBLE) END AS pct_missing
FROM C
