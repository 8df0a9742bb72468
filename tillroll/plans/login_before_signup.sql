SELECT USER_ID, ACTIVE_IND, ROLE, STATE_CD, SIGN_UP_SRC, CREATE_UTC_TMS, LAST_LOGIN_UTC_TMS, CAST(floor((epoch_us(CREATE_UTC_TMS) - epoch_us(LAST_LOGIN_UTC_TMS)) / 86400000000.0) AS BIGINT) AS GAP_DAYS
FROM U WHERE LAST_LOGIN_UTC_TMS < CREATE_UTC_TMS
