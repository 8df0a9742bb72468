-- Model relations over the raw exports, as DuckDB common table expressions.
-- RAW_ITEMS: receipts with the item list parsed; L: typed receipt lines; U: typed users without
-- whole-row duplicates; B: typed brands; S: distinct headers of receipts with items; H: typed
-- headers of every receipt row; LV: the latest version of each receipt; D: lines left-joined to
-- brands on the barcode; U1: one user record per id.
WITH RAW_ITEMS AS (
  SELECT *, from_json(rewardsReceiptItemList, '[{"barcode":"VARCHAR", "brandCode":"VARCHAR", "competitiveProduct":"VARCHAR", "competitorRewardsGroup":"VARCHAR", "deleted":"VARCHAR", "description":"VARCHAR", "discountedItemPrice":"VARCHAR", "finalPrice":"VARCHAR", "itemNumber":"VARCHAR", "itemPrice":"VARCHAR", "metabriteCampaignId":"VARCHAR", "needsFetchReview":"VARCHAR", "needsFetchReviewReason":"VARCHAR", "originalFinalPrice":"VARCHAR", "originalMetaBriteBarcode":"VARCHAR", "originalMetaBriteDescription":"VARCHAR", "originalMetaBriteItemPrice":"VARCHAR", "originalMetaBriteQuantityPurchased":"VARCHAR", "originalReceiptItemText":"VARCHAR", "partnerItemId":"VARCHAR", "pointsEarned":"VARCHAR", "pointsNotAwardedReason":"VARCHAR", "pointsPayerId":"VARCHAR", "preventTargetGapPoints":"VARCHAR", "priceAfterCoupon":"VARCHAR", "quantityPurchased":"VARCHAR", "rewardsGroup":"VARCHAR", "rewardsProductPartnerId":"VARCHAR", "targetPrice":"VARCHAR", "userFlaggedBarcode":"VARCHAR", "userFlaggedDescription":"VARCHAR", "userFlaggedNewItem":"VARCHAR", "userFlaggedPrice":"VARCHAR", "userFlaggedQuantity":"VARCHAR"}]') AS __items
  FROM receipts
),
H AS (
  SELECT
    upper(CAST("_id" AS VARCHAR)) AS RECEIPT_ID,
    TRY_CAST("bonusPointsEarned" AS SMALLINT) AS TTL_BONUS_PTS_EARN_QTY,
    upper(CAST("bonusPointsEarnedReason" AS VARCHAR)) AS TTL_BONUS_PTS_EARN_RSN,
    epoch_ms(CAST("createDate" AS BIGINT)) AS EVENT_CREATE_UTC_TMS,
    epoch_ms(CAST("dateScanned" AS BIGINT)) AS SCAN_UTC_TMS,
    epoch_ms(CAST("finishedDate" AS BIGINT)) AS FINISH_UTC_TMS,
    epoch_ms(CAST("modifyDate" AS BIGINT)) AS MODIFY_UTC_TMS,
    epoch_ms(CAST("pointsAwardedDate" AS BIGINT)) AS PTS_AWD_UTC_TMS,
    CASE WHEN regexp_full_match(CAST("pointsEarned" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("pointsEarned" AS DECIMAL(18,2)) END AS TTL_PTS_EARN_QTY,
    epoch_ms(CAST("purchaseDate" AS BIGINT)) AS PURCH_UTC_TMS,
    TRY_CAST("purchasedItemCount" AS SMALLINT) AS TTL_PURCH_ITEM_QTY,
    upper(CAST("rewardsReceiptStatus" AS VARCHAR)) AS RECEIPT_STATUS,
    CASE WHEN regexp_full_match(CAST("totalSpent" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("totalSpent" AS DECIMAL(18,2)) END AS TTL_SPENT_AMT,
    upper(CAST("userId" AS VARCHAR)) AS USER_ID,
    json_array_length(rewardsReceiptItemList) AS ITEM_CNT
  FROM receipts
),
L AS (
  SELECT
    upper(CAST(r."_id" AS VARCHAR)) AS RECEIPT_ID,
    TRY_CAST(r."bonusPointsEarned" AS SMALLINT) AS TTL_BONUS_PTS_EARN_QTY,
    upper(CAST(r."bonusPointsEarnedReason" AS VARCHAR)) AS TTL_BONUS_PTS_EARN_RSN,
    epoch_ms(CAST(r."createDate" AS BIGINT)) AS EVENT_CREATE_UTC_TMS,
    epoch_ms(CAST(r."dateScanned" AS BIGINT)) AS SCAN_UTC_TMS,
    epoch_ms(CAST(r."finishedDate" AS BIGINT)) AS FINISH_UTC_TMS,
    epoch_ms(CAST(r."modifyDate" AS BIGINT)) AS MODIFY_UTC_TMS,
    epoch_ms(CAST(r."pointsAwardedDate" AS BIGINT)) AS PTS_AWD_UTC_TMS,
    CASE WHEN regexp_full_match(CAST(r."pointsEarned" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r."pointsEarned" AS DECIMAL(18,2)) END AS TTL_PTS_EARN_QTY,
    epoch_ms(CAST(r."purchaseDate" AS BIGINT)) AS PURCH_UTC_TMS,
    TRY_CAST(r."purchasedItemCount" AS SMALLINT) AS TTL_PURCH_ITEM_QTY,
    upper(CAST(r."rewardsReceiptStatus" AS VARCHAR)) AS RECEIPT_STATUS,
    CASE WHEN regexp_full_match(CAST(r."totalSpent" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r."totalSpent" AS DECIMAL(18,2)) END AS TTL_SPENT_AMT,
    upper(CAST(r."userId" AS VARCHAR)) AS USER_ID,
    upper(CAST(r.__items[r.__pos]."barcode" AS VARCHAR)) AS ITEM_BARCODE,
    upper(CAST(r.__items[r.__pos]."brandCode" AS VARCHAR)) AS BRAND_CD,
    CASE WHEN upper(CAST(r.__items[r.__pos]."competitiveProduct" AS VARCHAR)) = 'TRUE' THEN 'Y' WHEN upper(CAST(r.__items[r.__pos]."competitiveProduct" AS VARCHAR)) = 'FALSE' THEN 'N' END AS COMPETITIVE_PROD_IND,
    upper(CAST(r.__items[r.__pos]."competitorRewardsGroup" AS VARCHAR)) AS COMPETITOR_REWARD_GRP,
    CASE WHEN upper(CAST(r.__items[r.__pos]."deleted" AS VARCHAR)) = 'TRUE' THEN 'Y' WHEN upper(CAST(r.__items[r.__pos]."deleted" AS VARCHAR)) = 'FALSE' THEN 'N' END AS DELETED_IND,
    upper(CAST(r.__items[r.__pos]."description" AS VARCHAR)) AS ITEM_DESC,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."discountedItemPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."discountedItemPrice" AS DECIMAL(18,2)) END AS ITEM_DISCNT_PRICE,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."finalPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."finalPrice" AS DECIMAL(18,2)) END AS ITEM_FINAL_PRICE,
    upper(CAST(r.__items[r.__pos]."itemNumber" AS VARCHAR)) AS ITEM_NBR_TXT,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."itemPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."itemPrice" AS DECIMAL(18,2)) END AS ITEM_PRICE,
    upper(CAST(r.__items[r.__pos]."metabriteCampaignId" AS VARCHAR)) AS METABRITE_CAMPAIGN_ID,
    CASE WHEN upper(CAST(r.__items[r.__pos]."needsFetchReview" AS VARCHAR)) = 'TRUE' THEN 'Y' WHEN upper(CAST(r.__items[r.__pos]."needsFetchReview" AS VARCHAR)) = 'FALSE' THEN 'N' END AS FETCH_REVIEW_NEED_IND,
    upper(CAST(r.__items[r.__pos]."needsFetchReviewReason" AS VARCHAR)) AS FETCH_REVIEW_NEED_RSN,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."originalFinalPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."originalFinalPrice" AS DECIMAL(18,2)) END AS ITEM_ORGNL_FINAL_PRICE,
    upper(CAST(r.__items[r.__pos]."originalMetaBriteBarcode" AS VARCHAR)) AS ORGNL_METABRITE_BARCODE,
    upper(CAST(r.__items[r.__pos]."originalMetaBriteDescription" AS VARCHAR)) AS ORGNL_METABRITE_DESC,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."originalMetaBriteItemPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."originalMetaBriteItemPrice" AS DECIMAL(18,2)) END AS ORGNL_METABRITE_ITEM_PRICE,
    TRY_CAST(r.__items[r.__pos]."originalMetaBriteQuantityPurchased" AS SMALLINT) AS ORGNL_METABRITE_PURCH_QTY,
    upper(CAST(r.__items[r.__pos]."originalReceiptItemText" AS VARCHAR)) AS ORGNL_RECEIPT_ITEM_TXT,
    upper(CAST(r.__items[r.__pos]."partnerItemId" AS VARCHAR)) AS PARTNER_ITEM_ID,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."pointsEarned" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."pointsEarned" AS DECIMAL(18,2)) END AS ITEM_PTS_EARN_QTY,
    upper(CAST(r.__items[r.__pos]."pointsNotAwardedReason" AS VARCHAR)) AS PTS_NOT_AWD_RSN,
    upper(CAST(r.__items[r.__pos]."pointsPayerId" AS VARCHAR)) AS PTS_PAYER_ID,
    CASE WHEN upper(CAST(r.__items[r.__pos]."preventTargetGapPoints" AS VARCHAR)) = 'TRUE' THEN 'Y' WHEN upper(CAST(r.__items[r.__pos]."preventTargetGapPoints" AS VARCHAR)) = 'FALSE' THEN 'N' END AS PREVENT_TARGET_GAP_PTS_IND,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."priceAfterCoupon" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."priceAfterCoupon" AS DECIMAL(18,2)) END AS PRICE_AFTER_COUPON,
    TRY_CAST(r.__items[r.__pos]."quantityPurchased" AS SMALLINT) AS PURCH_QTY,
    upper(CAST(r.__items[r.__pos]."rewardsGroup" AS VARCHAR)) AS REWARD_GRP,
    upper(CAST(r.__items[r.__pos]."rewardsProductPartnerId" AS VARCHAR)) AS REWARD_PROD_PARTNER_ID,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."targetPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."targetPrice" AS DECIMAL(18,2)) END AS TARGET_PRICE,
    upper(CAST(r.__items[r.__pos]."userFlaggedBarcode" AS VARCHAR)) AS USER_FLAGGED_BARCODE,
    upper(CAST(r.__items[r.__pos]."userFlaggedDescription" AS VARCHAR)) AS USER_FLAGGED_DESC,
    CASE WHEN upper(CAST(r.__items[r.__pos]."userFlaggedNewItem" AS VARCHAR)) = 'TRUE' THEN 'Y' WHEN upper(CAST(r.__items[r.__pos]."userFlaggedNewItem" AS VARCHAR)) = 'FALSE' THEN 'N' END AS USER_FLAGGED_NEW_ITEM_IND,
    CASE WHEN regexp_full_match(CAST(r.__items[r.__pos]."userFlaggedPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(r.__items[r.__pos]."userFlaggedPrice" AS DECIMAL(18,2)) END AS USER_FLAGGED_PRICE,
    TRY_CAST(r.__items[r.__pos]."userFlaggedQuantity" AS SMALLINT) AS USER_FLAGGED_QTY,
    CAST(r.__pos AS INTEGER) AS ITEM_POS
  FROM (SELECT *, UNNEST(generate_series(1, len(__items))) AS __pos FROM RAW_ITEMS WHERE len(__items) > 0) r
),
U0 AS (
  SELECT
    upper(CAST("_id" AS VARCHAR)) AS USER_ID,
    CASE WHEN upper(CAST("active" AS VARCHAR)) = 'TRUE' THEN 'Y' WHEN upper(CAST("active" AS VARCHAR)) = 'FALSE' THEN 'N' END AS ACTIVE_IND,
    upper(CAST("role" AS VARCHAR)) AS ROLE,
    upper(CAST("state" AS VARCHAR)) AS STATE_CD,
    upper(CAST("signUpSource" AS VARCHAR)) AS SIGN_UP_SRC,
    epoch_ms(CAST("createdDate" AS BIGINT)) AS CREATE_UTC_TMS,
    epoch_ms(CAST("lastLogin" AS BIGINT)) AS LAST_LOGIN_UTC_TMS
  FROM users
),
U AS (SELECT DISTINCT * FROM U0),
B AS (
  SELECT
    upper(CAST("_id" AS VARCHAR)) AS BRAND_ID,
    upper(CAST("barcode" AS VARCHAR)) AS ITEM_BARCODE,
    upper(CAST("cpg_id" AS VARCHAR)) AS CPG,
    upper(CAST("brandCode" AS VARCHAR)) AS BRAND_CD,
    upper(CAST("name" AS VARCHAR)) AS BRAND_NM,
    upper(CAST("categoryCode" AS VARCHAR)) AS CATEGORY_CD,
    upper(CAST("category" AS VARCHAR)) AS CATEGORY_NM,
    CASE WHEN upper(CAST("topBrand" AS VARCHAR)) = 'TRUE' THEN 'Y' WHEN upper(CAST("topBrand" AS VARCHAR)) = 'FALSE' THEN 'N' END AS TOP_BRAND_IND
  FROM brands
),
S AS (SELECT DISTINCT RECEIPT_ID, USER_ID, RECEIPT_STATUS, TTL_PURCH_ITEM_QTY, TTL_SPENT_AMT, TTL_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, PURCH_UTC_TMS, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, MODIFY_UTC_TMS, FINISH_UTC_TMS, PTS_AWD_UTC_TMS FROM H WHERE ITEM_CNT > 0),
LV AS (
  SELECT RECEIPT_ID, USER_ID, RECEIPT_STATUS, TTL_PURCH_ITEM_QTY, TTL_SPENT_AMT, TTL_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_QTY, TTL_BONUS_PTS_EARN_RSN, PURCH_UTC_TMS, EVENT_CREATE_UTC_TMS, SCAN_UTC_TMS, MODIFY_UTC_TMS, FINISH_UTC_TMS, PTS_AWD_UTC_TMS, CAST(ITEM_CNT AS INTEGER) AS ITEM_CNT
  FROM (SELECT *, row_number() OVER (PARTITION BY RECEIPT_ID ORDER BY MODIFY_UTC_TMS DESC) AS __rn FROM H)
  WHERE __rn = 1
),
D AS (
  SELECT L.*, B.BRAND_ID, B.BRAND_NM, B.CATEGORY_NM
  FROM L LEFT JOIN B ON L.ITEM_BARCODE = B.ITEM_BARCODE
),
U1 AS (
  SELECT USER_ID, ACTIVE_IND, ROLE, STATE_CD, SIGN_UP_SRC, CREATE_UTC_TMS, LAST_LOGIN_UTC_TMS, RECORD_CNT
  FROM (
    SELECT *, count(*) OVER (PARTITION BY USER_ID) AS RECORD_CNT,
      row_number() OVER (PARTITION BY USER_ID ORDER BY LAST_LOGIN_UTC_TMS DESC NULLS LAST,
        CREATE_UTC_TMS DESC NULLS LAST, STATE_CD ASC NULLS FIRST, ROLE ASC NULLS FIRST,
        SIGN_UP_SRC ASC NULLS FIRST, ACTIVE_IND ASC NULLS FIRST) AS __rn
    FROM U0
  ) WHERE __rn = 1
)
