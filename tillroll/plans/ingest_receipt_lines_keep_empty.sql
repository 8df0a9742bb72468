SELECT RECEIPT_ID, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, FINISH_UTC_TMS, MODIFY_UTC_TMS, PTS_AWD_UTC_TMS, TTL_PTS_EARN_QTY, PURCH_UTC_TMS, TTL_PURCH_ITEM_QTY, RECEIPT_STATUS, TTL_SPENT_AMT, USER_ID, ITEM_BARCODE, BRAND_CD, COMPETITIVE_PROD_IND, COMPETITOR_REWARD_GRP, DELETED_IND, ITEM_DESC, ITEM_DISCNT_PRICE, ITEM_FINAL_PRICE, ITEM_NBR_TXT, ITEM_PRICE, METABRITE_CAMPAIGN_ID, FETCH_REVIEW_NEED_IND, FETCH_REVIEW_NEED_RSN, ITEM_ORGNL_FINAL_PRICE, ORGNL_METABRITE_BARCODE, ORGNL_METABRITE_DESC, ORGNL_METABRITE_ITEM_PRICE, ORGNL_METABRITE_PURCH_QTY, ORGNL_RECEIPT_ITEM_TXT, PARTNER_ITEM_ID, ITEM_PTS_EARN_QTY, PTS_NOT_AWD_RSN, PTS_PAYER_ID, PREVENT_TARGET_GAP_PTS_IND, PRICE_AFTER_COUPON, PURCH_QTY, REWARD_GRP, REWARD_PROD_PARTNER_ID, TARGET_PRICE, USER_FLAGGED_BARCODE, USER_FLAGGED_DESC, USER_FLAGGED_NEW_ITEM_IND, USER_FLAGGED_PRICE, USER_FLAGGED_QTY, ITEM_POS FROM L
UNION ALL
SELECT RECEIPT_ID, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, FINISH_UTC_TMS, MODIFY_UTC_TMS, PTS_AWD_UTC_TMS, TTL_PTS_EARN_QTY, PURCH_UTC_TMS, TTL_PURCH_ITEM_QTY, RECEIPT_STATUS, TTL_SPENT_AMT, USER_ID, CAST(NULL AS VARCHAR) AS ITEM_BARCODE, CAST(NULL AS VARCHAR) AS BRAND_CD, CAST(NULL AS VARCHAR) AS COMPETITIVE_PROD_IND, CAST(NULL AS VARCHAR) AS COMPETITOR_REWARD_GRP, CAST(NULL AS VARCHAR) AS DELETED_IND, CAST(NULL AS VARCHAR) AS ITEM_DESC, CAST(NULL AS DECIMAL(18,2)) AS ITEM_DISCNT_PRICE, CAST(NULL AS DECIMAL(18,2)) AS ITEM_FINAL_PRICE, CAST(NULL AS VARCHAR) AS ITEM_NBR_TXT, CAST(NULL AS DECIMAL(18,2)) AS ITEM_PRICE, CAST(NULL AS VARCHAR) AS METABRITE_CAMPAIGN_ID, CAST(NULL AS VARCHAR) AS FETCH_REVIEW_NEED_IND, CAST(NULL AS VARCHAR) AS FETCH_REVIEW_NEED_RSN, CAST(NULL AS DECIMAL(18,2)) AS ITEM_ORGNL_FINAL_PRICE, CAST(NULL AS VARCHAR) AS ORGNL_METABRITE_BARCODE, CAST(NULL AS VARCHAR) AS ORGNL_METABRITE_DESC, CAST(NULL AS DECIMAL(18,2)) AS ORGNL_METABRITE_ITEM_PRICE, CAST(NULL AS SMALLINT) AS ORGNL_METABRITE_PURCH_QTY, CAST(NULL AS VARCHAR) AS ORGNL_RECEIPT_ITEM_TXT, CAST(NULL AS VARCHAR) AS PARTNER_ITEM_ID, CAST(NULL AS DECIMAL(18,2)) AS ITEM_PTS_EARN_QTY, CAST(NULL AS VARCHAR) AS PTS_NOT_AWD_RSN, CAST(NULL AS VARCHAR) AS PTS_PAYER_ID, CAST(NULL AS VARCHAR) AS PREVENT_TARGET_GAP_PTS_IND, CAST(NULL AS DECIMAL(18,2)) AS PRICE_AFTER_COUPON, CAST(NULL AS SMALLINT) AS PURCH_QTY, CAST(NULL AS VARCHAR) AS REWARD_GRP, CAST(NULL AS VARCHAR) AS REWARD_PROD_PARTNER_ID, CAST(NULL AS DECIMAL(18,2)) AS TARGET_PRICE, CAST(NULL AS VARCHAR) AS USER_FLAGGED_BARCODE, CAST(NULL AS VARCHAR) AS USER_FLAGGED_DESC, CAST(NULL AS VARCHAR) AS USER_FLAGGED_NEW_ITEM_IND, CAST(NULL AS DECIMAL(18,2)) AS USER_FLAGGED_PRICE, CAST(NULL AS SMALLINT) AS USER_FLAGGED_QTY, CAST(NULL AS INTEGER) AS ITEM_POS
FROM H WHERE ITEM_CNT IS NULL OR ITEM_CNT = 0
