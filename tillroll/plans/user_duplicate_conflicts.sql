WITH A AS (
  SELECT USER_ID, count(*) AS RECORD_CNT,
         count(DISTINCT coalesce(CAST(ACTIVE_IND AS VARCHAR), '<null>')) AS N_ACTIVE_IND,
         count(DISTINCT coalesce(CAST(ROLE AS VARCHAR), '<null>')) AS N_ROLE,
         count(DISTINCT coalesce(CAST(STATE_CD AS VARCHAR), '<null>')) AS N_STATE_CD,
         count(DISTINCT coalesce(CAST(SIGN_UP_SRC AS VARCHAR), '<null>')) AS N_SIGN_UP_SRC,
         count(DISTINCT coalesce(CAST(CREATE_UTC_TMS AS VARCHAR), '<null>')) AS N_CREATE_UTC_TMS,
         count(DISTINCT coalesce(CAST(LAST_LOGIN_UTC_TMS AS VARCHAR), '<null>')) AS N_LAST_LOGIN_UTC_TMS
  FROM U GROUP BY USER_ID
)
SELECT USER_ID, RECORD_CNT, concat_ws(',', CASE WHEN N_ACTIVE_IND > 1 THEN 'ACTIVE_IND' END, CASE WHEN N_ROLE > 1 THEN 'ROLE' END, CASE WHEN N_STATE_CD > 1 THEN 'STATE_CD' END, CASE WHEN N_SIGN_UP_SRC > 1 THEN 'SIGN_UP_SRC' END, CASE WHEN N_CREATE_UTC_TMS > 1 THEN 'CREATE_UTC_TMS' END, CASE WHEN N_LAST_LOGIN_UTC_TMS > 1 THEN 'LAST_LOGIN_UTC_TMS' END) AS CONFLICT_COLUMNS
FROM A WHERE RECORD_CNT > 1
