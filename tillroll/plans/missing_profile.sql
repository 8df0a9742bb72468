SELECT *, CASE WHEN ROW_CNT > 0 THEN CAST(NULL_CNT + BLANK_CNT AS DOUBLE) / ROW_CNT END AS MISSING_FRAC FROM (
SELECT 'USERS' AS TABLE_NAME, 'USER_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE USER_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(USER_ID, ' ') = '') AS BLANK_CNT FROM U
UNION ALL
SELECT 'USERS' AS TABLE_NAME, 'ACTIVE_IND' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ACTIVE_IND IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ACTIVE_IND, ' ') = '') AS BLANK_CNT FROM U
UNION ALL
SELECT 'USERS' AS TABLE_NAME, 'ROLE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ROLE IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ROLE, ' ') = '') AS BLANK_CNT FROM U
UNION ALL
SELECT 'USERS' AS TABLE_NAME, 'STATE_CD' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE STATE_CD IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(STATE_CD, ' ') = '') AS BLANK_CNT FROM U
UNION ALL
SELECT 'USERS' AS TABLE_NAME, 'SIGN_UP_SRC' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE SIGN_UP_SRC IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(SIGN_UP_SRC, ' ') = '') AS BLANK_CNT FROM U
UNION ALL
SELECT 'USERS' AS TABLE_NAME, 'CREATE_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE CREATE_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM U
UNION ALL
SELECT 'USERS' AS TABLE_NAME, 'LAST_LOGIN_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE LAST_LOGIN_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM U
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'BRAND_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE BRAND_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(BRAND_ID, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'ITEM_BARCODE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_BARCODE IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ITEM_BARCODE, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'CPG' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE CPG IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(CPG, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'BRAND_CD' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE BRAND_CD IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(BRAND_CD, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'BRAND_NM' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE BRAND_NM IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(BRAND_NM, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'CATEGORY_CD' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE CATEGORY_CD IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(CATEGORY_CD, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'CATEGORY_NM' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE CATEGORY_NM IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(CATEGORY_NM, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'BRANDS' AS TABLE_NAME, 'TOP_BRAND_IND' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE TOP_BRAND_IND IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(TOP_BRAND_IND, ' ') = '') AS BLANK_CNT FROM B
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'RECEIPT_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE RECEIPT_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(RECEIPT_ID, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'TTL_BONUS_PTS_EARN_QTY' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE TTL_BONUS_PTS_EARN_QTY IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'TTL_BONUS_PTS_EARN_RSN' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE TTL_BONUS_PTS_EARN_RSN IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(TTL_BONUS_PTS_EARN_RSN, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'EVENT_CREATE_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE EVENT_CREATE_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'SCAN_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE SCAN_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'FINISH_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE FINISH_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'MODIFY_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE MODIFY_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PTS_AWD_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PTS_AWD_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'TTL_PTS_EARN_QTY' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE TTL_PTS_EARN_QTY IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PURCH_UTC_TMS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PURCH_UTC_TMS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'TTL_PURCH_ITEM_QTY' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE TTL_PURCH_ITEM_QTY IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'RECEIPT_STATUS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE RECEIPT_STATUS IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(RECEIPT_STATUS, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'TTL_SPENT_AMT' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE TTL_SPENT_AMT IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'USER_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE USER_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(USER_ID, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_BARCODE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_BARCODE IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ITEM_BARCODE, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'BRAND_CD' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE BRAND_CD IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(BRAND_CD, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'COMPETITIVE_PROD_IND' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE COMPETITIVE_PROD_IND IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(COMPETITIVE_PROD_IND, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'COMPETITOR_REWARD_GRP' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE COMPETITOR_REWARD_GRP IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(COMPETITOR_REWARD_GRP, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'DELETED_IND' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE DELETED_IND IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(DELETED_IND, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_DESC' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_DESC IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ITEM_DESC, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_DISCNT_PRICE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_DISCNT_PRICE IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_FINAL_PRICE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_FINAL_PRICE IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_NBR_TXT' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_NBR_TXT IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ITEM_NBR_TXT, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_PRICE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_PRICE IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'METABRITE_CAMPAIGN_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE METABRITE_CAMPAIGN_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(METABRITE_CAMPAIGN_ID, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'FETCH_REVIEW_NEED_IND' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE FETCH_REVIEW_NEED_IND IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(FETCH_REVIEW_NEED_IND, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'FETCH_REVIEW_NEED_RSN' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE FETCH_REVIEW_NEED_RSN IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(FETCH_REVIEW_NEED_RSN, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_ORGNL_FINAL_PRICE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_ORGNL_FINAL_PRICE IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ORGNL_METABRITE_BARCODE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ORGNL_METABRITE_BARCODE IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ORGNL_METABRITE_BARCODE, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ORGNL_METABRITE_DESC' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ORGNL_METABRITE_DESC IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ORGNL_METABRITE_DESC, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ORGNL_METABRITE_ITEM_PRICE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ORGNL_METABRITE_ITEM_PRICE IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ORGNL_METABRITE_PURCH_QTY' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ORGNL_METABRITE_PURCH_QTY IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ORGNL_RECEIPT_ITEM_TXT' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ORGNL_RECEIPT_ITEM_TXT IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(ORGNL_RECEIPT_ITEM_TXT, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PARTNER_ITEM_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PARTNER_ITEM_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(PARTNER_ITEM_ID, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_PTS_EARN_QTY' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_PTS_EARN_QTY IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PTS_NOT_AWD_RSN' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PTS_NOT_AWD_RSN IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(PTS_NOT_AWD_RSN, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PTS_PAYER_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PTS_PAYER_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(PTS_PAYER_ID, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PREVENT_TARGET_GAP_PTS_IND' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PREVENT_TARGET_GAP_PTS_IND IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(PREVENT_TARGET_GAP_PTS_IND, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PRICE_AFTER_COUPON' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PRICE_AFTER_COUPON IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'PURCH_QTY' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE PURCH_QTY IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'REWARD_GRP' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE REWARD_GRP IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(REWARD_GRP, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'REWARD_PROD_PARTNER_ID' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE REWARD_PROD_PARTNER_ID IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(REWARD_PROD_PARTNER_ID, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'TARGET_PRICE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE TARGET_PRICE IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'USER_FLAGGED_BARCODE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE USER_FLAGGED_BARCODE IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(USER_FLAGGED_BARCODE, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'USER_FLAGGED_DESC' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE USER_FLAGGED_DESC IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(USER_FLAGGED_DESC, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'USER_FLAGGED_NEW_ITEM_IND' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE USER_FLAGGED_NEW_ITEM_IND IS NULL) AS NULL_CNT, count(*) FILTER (WHERE trim(USER_FLAGGED_NEW_ITEM_IND, ' ') = '') AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'USER_FLAGGED_PRICE' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE USER_FLAGGED_PRICE IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'USER_FLAGGED_QTY' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE USER_FLAGGED_QTY IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
UNION ALL
SELECT 'RECEIPT_LINES' AS TABLE_NAME, 'ITEM_POS' AS COLUMN_NAME, count(*) AS ROW_CNT, count(*) FILTER (WHERE ITEM_POS IS NULL) AS NULL_CNT, CAST(0 AS BIGINT) AS BLANK_CNT FROM L
)
