SELECT USER_ID, ACTIVE_IND, ROLE, STATE_CD, SIGN_UP_SRC, CREATE_UTC_TMS, coalesce(LAST_LOGIN_UTC_TMS, CREATE_UTC_TMS) AS LAST_LOGIN_UTC_TMS FROM U
