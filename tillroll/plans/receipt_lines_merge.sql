SELECT DISTINCT L.RECEIPT_ID, L.TTL_BONUS_PTS_EARN_QTY, L.TTL_BONUS_PTS_EARN_RSN, L.EVENT_CREATE_UTC_TMS, L.SCAN_UTC_TMS, L.FINISH_UTC_TMS, L.MODIFY_UTC_TMS, L.PTS_AWD_UTC_TMS, L.TTL_PTS_EARN_QTY, L.PURCH_UTC_TMS, L.TTL_PURCH_ITEM_QTY, L.RECEIPT_STATUS, L.TTL_SPENT_AMT, L.USER_ID, L.ITEM_BARCODE, L.BRAND_CD, L.COMPETITIVE_PROD_IND, L.COMPETITOR_REWARD_GRP, L.DELETED_IND, L.ITEM_DESC, L.ITEM_DISCNT_PRICE, L.ITEM_FINAL_PRICE, L.ITEM_NBR_TXT, L.ITEM_PRICE, L.METABRITE_CAMPAIGN_ID, L.FETCH_REVIEW_NEED_IND, L.FETCH_REVIEW_NEED_RSN, L.ITEM_ORGNL_FINAL_PRICE, L.ORGNL_METABRITE_BARCODE, L.ORGNL_METABRITE_DESC, L.ORGNL_METABRITE_ITEM_PRICE, L.ORGNL_METABRITE_PURCH_QTY, L.ORGNL_RECEIPT_ITEM_TXT, L.PARTNER_ITEM_ID, L.ITEM_PTS_EARN_QTY, L.PTS_NOT_AWD_RSN, L.PTS_PAYER_ID, L.PREVENT_TARGET_GAP_PTS_IND, L.PRICE_AFTER_COUPON, L.PURCH_QTY, L.REWARD_GRP, L.REWARD_PROD_PARTNER_ID, L.TARGET_PRICE, L.USER_FLAGGED_BARCODE, L.USER_FLAGGED_DESC, L.USER_FLAGGED_NEW_ITEM_IND, L.USER_FLAGGED_PRICE, L.USER_FLAGGED_QTY, L.ITEM_POS
FROM L JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) W
  ON L.RECEIPT_ID = W.RECEIPT_ID AND L.MODIFY_UTC_TMS = W.M
