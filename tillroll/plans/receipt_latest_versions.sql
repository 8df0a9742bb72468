SELECT RECEIPT_ID, USER_ID, RECEIPT_STATUS, TTL_PURCH_ITEM_QTY, TTL_SPENT_AMT, TTL_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, PURCH_UTC_TMS, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, MODIFY_UTC_TMS, FINISH_UTC_TMS, PTS_AWD_UTC_TMS, ITEM_CNT FROM LV
