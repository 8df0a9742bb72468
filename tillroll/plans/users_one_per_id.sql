SELECT USER_ID, ACTIVE_IND, ROLE, STATE_CD, SIGN_UP_SRC, CREATE_UTC_TMS, LAST_LOGIN_UTC_TMS, RECORD_CNT FROM U1
