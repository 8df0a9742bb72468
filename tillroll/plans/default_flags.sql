SELECT RECEIPT_ID, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, FINISH_UTC_TMS, MODIFY_UTC_TMS, PTS_AWD_UTC_TMS, TTL_PTS_EARN_QTY, PURCH_UTC_TMS, TTL_PURCH_ITEM_QTY, RECEIPT_STATUS, TTL_SPENT_AMT, USER_ID, ITEM_BARCODE, BRAND_CD, coalesce(COMPETITIVE_PROD_IND, 'N') AS COMPETITIVE_PROD_IND, COMPETITOR_REWARD_GRP, coalesce(DELETED_IND, 'N') AS DELETED_IND, ITEM_DESC, ITEM_DISCNT_PRICE, ITEM_FINAL_PRICE, ITEM_NBR_TXT, ITEM_PRICE, METABRITE_CAMPAIGN_ID, coalesce(FETCH_REVIEW_NEED_IND, 'N') AS FETCH_REVIEW_NEED_IND, FETCH_REVIEW_NEED_RSN, ITEM_ORGNL_FINAL_PRICE, ORGNL_METABRITE_BARCODE, ORGNL_METABRITE_DESC, ORGNL_METABRITE_ITEM_PRICE, ORGNL_METABRITE_PURCH_QTY, ORGNL_RECEIPT_ITEM_TXT, PARTNER_ITEM_ID, ITEM_PTS_EARN_QTY, PTS_NOT_AWD_RSN, PTS_PAYER_ID, coalesce(PREVENT_TARGET_GAP_PTS_IND, 'N') AS PREVENT_TARGET_GAP_PTS_IND, PRICE_AFTER_COUPON, PURCH_QTY, REWARD_GRP, REWARD_PROD_PARTNER_ID, TARGET_PRICE, USER_FLAGGED_BARCODE, USER_FLAGGED_DESC, coalesce(USER_FLAGGED_NEW_ITEM_IND, 'N') AS USER_FLAGGED_NEW_ITEM_IND, USER_FLAGGED_PRICE, USER_FLAGGED_QTY, ITEM_POS FROM L
