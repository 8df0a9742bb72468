WITH V AS (SELECT DISTINCT RECEIPT_ID, USER_ID, RECEIPT_STATUS, TTL_PURCH_ITEM_QTY, TTL_SPENT_AMT, TTL_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, PURCH_UTC_TMS, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, MODIFY_UTC_TMS, FINISH_UTC_TMS, PTS_AWD_UTC_TMS FROM H),
P AS (
  SELECT *,
         lag(MODIFY_UTC_TMS) OVER w AS P_MODIFY_UTC_TMS,
         lag(USER_ID) OVER w AS P_USER_ID,
         lag(RECEIPT_STATUS) OVER w AS P_RECEIPT_STATUS,
         lag(TTL_PURCH_ITEM_QTY) OVER w AS P_TTL_PURCH_ITEM_QTY,
         lag(TTL_SPENT_AMT) OVER w AS P_TTL_SPENT_AMT,
         lag(TTL_PTS_EARN_QTY) OVER w AS P_TTL_PTS_EARN_QTY,
         lag(TTL_BONUS_PTS_EARN_QTY) OVER w AS P_TTL_BONUS_PTS_EARN_QTY,
         lag(TTL_BONUS_PTS_EARN_RSN) OVER w AS P_TTL_BONUS_PTS_EARN_RSN,
         lag(PURCH_UTC_TMS) OVER w AS P_PURCH_UTC_TMS,
         lag(EVENT_CREATE_UTC_TMS) OVER w AS P_EVENT_CREATE_UTC_TMS,
         lag(SCAN_UTC_TMS) OVER w AS P_SCAN_UTC_TMS,
         lag(FINISH_UTC_TMS) OVER w AS P_FINISH_UTC_TMS,
         lag(PTS_AWD_UTC_TMS) OVER w AS P_PTS_AWD_UTC_TMS,
         row_number() OVER w AS N
  FROM V
  WINDOW w AS (PARTITION BY RECEIPT_ID ORDER BY MODIFY_UTC_TMS ASC NULLS FIRST, USER_ID ASC NULLS FIRST, RECEIPT_STATUS ASC NULLS FIRST, TTL_PURCH_ITEM_QTY ASC NULLS FIRST, TTL_SPENT_AMT ASC NULLS FIRST, TTL_PTS_EARN_QTY ASC NULLS FIRST, TTL_BONUS_PTS_EARN_QTY ASC NULLS FIRST, TTL_BONUS_PTS_EARN_RSN ASC NULLS FIRST, PURCH_UTC_TMS ASC NULLS FIRST, EVENT_CREATE_UTC_TMS ASC NULLS FIRST, SCAN_UTC_TMS ASC NULLS FIRST, FINISH_UTC_TMS ASC NULLS FIRST, PTS_AWD_UTC_TMS ASC NULLS FIRST)
)
SELECT RECEIPT_ID, P_MODIFY_UTC_TMS AS FROM_MODIFY_TMS, MODIFY_UTC_TMS AS TO_MODIFY_TMS,
       P_RECEIPT_STATUS AS FROM_STATUS, RECEIPT_STATUS AS TO_STATUS,
       concat_ws(',', CASE WHEN USER_ID IS DISTINCT FROM P_USER_ID THEN 'USER_ID' END, CASE WHEN RECEIPT_STATUS IS DISTINCT FROM P_RECEIPT_STATUS THEN 'RECEIPT_STATUS' END, CASE WHEN TTL_PURCH_ITEM_QTY IS DISTINCT FROM P_TTL_PURCH_ITEM_QTY THEN 'TTL_PURCH_ITEM_QTY' END, CASE WHEN TTL_SPENT_AMT IS DISTINCT FROM P_TTL_SPENT_AMT THEN 'TTL_SPENT_AMT' END, CASE WHEN TTL_PTS_EARN_QTY IS DISTINCT FROM P_TTL_PTS_EARN_QTY THEN 'TTL_PTS_EARN_QTY' END, CASE WHEN TTL_BONUS_PTS_EARN_QTY IS DISTINCT FROM P_TTL_BONUS_PTS_EARN_QTY THEN 'TTL_BONUS_PTS_EARN_QTY' END, CASE WHEN TTL_BONUS_PTS_EARN_RSN IS DISTINCT FROM P_TTL_BONUS_PTS_EARN_RSN THEN 'TTL_BONUS_PTS_EARN_RSN' END, CASE WHEN PURCH_UTC_TMS IS DISTINCT FROM P_PURCH_UTC_TMS THEN 'PURCH_UTC_TMS' END, CASE WHEN EVENT_CREATE_UTC_TMS IS DISTINCT FROM P_EVENT_CREATE_UTC_TMS THEN 'EVENT_CREATE_UTC_TMS' END, CASE WHEN SCAN_UTC_TMS IS DISTINCT FROM P_SCAN_UTC_TMS THEN 'SCAN_UTC_TMS' END, CASE WHEN FINISH_UTC_TMS IS DISTINCT FROM P_FINISH_UTC_TMS THEN 'FINISH_UTC_TMS' END, CASE WHEN PTS_AWD_UTC_TMS IS DISTINCT FROM P_PTS_AWD_UTC_TMS THEN 'PTS_AWD_UTC_TMS' END) AS CHANGED_COLUMNS
FROM P WHERE N > 1
