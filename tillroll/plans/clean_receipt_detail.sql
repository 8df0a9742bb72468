WITH E AS (
  SELECT RECEIPT_ID, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, FINISH_UTC_TMS, MODIFY_UTC_TMS, PTS_AWD_UTC_TMS, TTL_PTS_EARN_QTY, PURCH_UTC_TMS, TTL_PURCH_ITEM_QTY, RECEIPT_STATUS, TTL_SPENT_AMT, USER_ID, ITEM_BARCODE, BRAND_CD, coalesce(COMPETITIVE_PROD_IND, 'N') AS COMPETITIVE_PROD_IND, COMPETITOR_REWARD_GRP, coalesce(DELETED_IND, 'N') AS DELETED_IND, nullif(regexp_replace(regexp_replace(ITEM_DESC, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'), '[\s\x0B\p{Z}]+', ' ', 'g'), '') AS ITEM_DESC, ITEM_DISCNT_PRICE, ITEM_FINAL_PRICE, ITEM_NBR_TXT, ITEM_PRICE, METABRITE_CAMPAIGN_ID, coalesce(FETCH_REVIEW_NEED_IND, 'N') AS FETCH_REVIEW_NEED_IND, FETCH_REVIEW_NEED_RSN, ITEM_ORGNL_FINAL_PRICE, ORGNL_METABRITE_BARCODE, ORGNL_METABRITE_DESC, ORGNL_METABRITE_ITEM_PRICE, ORGNL_METABRITE_PURCH_QTY, ORGNL_RECEIPT_ITEM_TXT, PARTNER_ITEM_ID, ITEM_PTS_EARN_QTY, PTS_NOT_AWD_RSN, PTS_PAYER_ID, coalesce(PREVENT_TARGET_GAP_PTS_IND, 'N') AS PREVENT_TARGET_GAP_PTS_IND, PRICE_AFTER_COUPON, PURCH_QTY, REWARD_GRP, REWARD_PROD_PARTNER_ID, TARGET_PRICE, USER_FLAGGED_BARCODE, USER_FLAGGED_DESC, coalesce(USER_FLAGGED_NEW_ITEM_IND, 'N') AS USER_FLAGGED_NEW_ITEM_IND, USER_FLAGGED_PRICE, USER_FLAGGED_QTY, ITEM_POS FROM L
  WHERE (ITEM_BARCODE IS NULL OR ITEM_BARCODE NOT IN (SELECT ITEM_BARCODE FROM (SELECT * FROM B WHERE coalesce(contains(BRAND_CD, 'TEST'), false) OR coalesce(contains(BRAND_NM, 'TEST'), false)) WHERE ITEM_BARCODE IS NOT NULL))
    AND (USER_ID IS NULL OR USER_ID NOT IN (SELECT USER_ID FROM U WHERE ROLE = 'STAFF' AND USER_ID IS NOT NULL))
),
BR AS (
  SELECT BRAND_ID, ITEM_BARCODE, CPG, BRAND_CD, BRAND_NM, CATEGORY_CD, CATEGORY_NM, TOP_BRAND_IND FROM (
    SELECT *, row_number() OVER (PARTITION BY ITEM_BARCODE ORDER BY BRAND_ID) AS rn FROM B WHERE ITEM_BARCODE IS NOT NULL
  ) WHERE rn = 1
),
DD AS (SELECT E.*, BR.BRAND_ID, BR.BRAND_NM, BR.CATEGORY_NM FROM E LEFT JOIN BR ON E.ITEM_BARCODE = BR.ITEM_BARCODE)
SELECT RECEIPT_ID || CAST(row_number() OVER (PARTITION BY RECEIPT_ID ORDER BY ITEM_BARCODE ASC NULLS FIRST, ITEM_POS ASC NULLS FIRST, BRAND_ID ASC NULLS FIRST, RECEIPT_ID ASC NULLS FIRST, USER_ID ASC NULLS FIRST, RECEIPT_STATUS ASC NULLS FIRST, ITEM_BARCODE ASC NULLS FIRST, BRAND_NM ASC NULLS FIRST, CATEGORY_NM ASC NULLS FIRST, ITEM_DESC ASC NULLS FIRST, ITEM_NBR_TXT ASC NULLS FIRST, PURCH_QTY ASC NULLS FIRST, ITEM_PRICE ASC NULLS FIRST, ITEM_DISCNT_PRICE ASC NULLS FIRST, PRICE_AFTER_COUPON ASC NULLS FIRST, ITEM_FINAL_PRICE ASC NULLS FIRST, TARGET_PRICE ASC NULLS FIRST, PTS_PAYER_ID ASC NULLS FIRST, ITEM_PTS_EARN_QTY ASC NULLS FIRST, PTS_NOT_AWD_RSN ASC NULLS FIRST, REWARD_GRP ASC NULLS FIRST, REWARD_PROD_PARTNER_ID ASC NULLS FIRST, PARTNER_ITEM_ID ASC NULLS FIRST, COMPETITIVE_PROD_IND ASC NULLS FIRST, COMPETITOR_REWARD_GRP ASC NULLS FIRST, METABRITE_CAMPAIGN_ID ASC NULLS FIRST, ORGNL_METABRITE_BARCODE ASC NULLS FIRST, ORGNL_METABRITE_DESC ASC NULLS FIRST, ORGNL_METABRITE_ITEM_PRICE ASC NULLS FIRST, ORGNL_METABRITE_PURCH_QTY ASC NULLS FIRST, ORGNL_RECEIPT_ITEM_TXT ASC NULLS FIRST, ITEM_ORGNL_FINAL_PRICE ASC NULLS FIRST, PREVENT_TARGET_GAP_PTS_IND ASC NULLS FIRST, DELETED_IND ASC NULLS FIRST, USER_FLAGGED_BARCODE ASC NULLS FIRST, USER_FLAGGED_DESC ASC NULLS FIRST, USER_FLAGGED_NEW_ITEM_IND ASC NULLS FIRST, USER_FLAGGED_PRICE ASC NULLS FIRST, USER_FLAGGED_QTY ASC NULLS FIRST, FETCH_REVIEW_NEED_IND ASC NULLS FIRST, FETCH_REVIEW_NEED_RSN ASC NULLS FIRST, PURCH_UTC_TMS ASC NULLS FIRST, EVENT_CREATE_UTC_TMS ASC NULLS FIRST, SCAN_UTC_TMS ASC NULLS FIRST, MODIFY_UTC_TMS ASC NULLS FIRST, FINISH_UTC_TMS ASC NULLS FIRST, PTS_AWD_UTC_TMS ASC NULLS FIRST, ITEM_POS ASC NULLS FIRST, BRAND_ID ASC NULLS FIRST) AS VARCHAR) AS RECEIPT_DTL_ID,
       RECEIPT_ID, USER_ID, RECEIPT_STATUS, ITEM_BARCODE, BRAND_NM, CATEGORY_NM, ITEM_DESC, ITEM_NBR_TXT, PURCH_QTY, ITEM_PRICE, ITEM_DISCNT_PRICE, PRICE_AFTER_COUPON, ITEM_FINAL_PRICE, TARGET_PRICE, PTS_PAYER_ID, ITEM_PTS_EARN_QTY, PTS_NOT_AWD_RSN, REWARD_GRP, REWARD_PROD_PARTNER_ID, PARTNER_ITEM_ID, COMPETITIVE_PROD_IND, COMPETITOR_REWARD_GRP, METABRITE_CAMPAIGN_ID, ORGNL_METABRITE_BARCODE, ORGNL_METABRITE_DESC, ORGNL_METABRITE_ITEM_PRICE, ORGNL_METABRITE_PURCH_QTY, ORGNL_RECEIPT_ITEM_TXT, ITEM_ORGNL_FINAL_PRICE, PREVENT_TARGET_GAP_PTS_IND, DELETED_IND, USER_FLAGGED_BARCODE, USER_FLAGGED_DESC, USER_FLAGGED_NEW_ITEM_IND, USER_FLAGGED_PRICE, USER_FLAGGED_QTY, FETCH_REVIEW_NEED_IND, FETCH_REVIEW_NEED_RSN, PURCH_UTC_TMS, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, MODIFY_UTC_TMS, FINISH_UTC_TMS, PTS_AWD_UTC_TMS
FROM DD
