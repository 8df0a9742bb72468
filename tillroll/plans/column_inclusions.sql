WITH VALS AS (
  SELECT DISTINCT 'USERS' AS T, C, V FROM (UNPIVOT (SELECT USER_ID, ROLE, STATE_CD, SIGN_UP_SRC FROM U) ON COLUMNS(*) INTO NAME C VALUE V)
  UNION ALL
  SELECT DISTINCT 'BRANDS' AS T, C, V FROM (UNPIVOT (SELECT BRAND_ID, ITEM_BARCODE, CPG, BRAND_CD, BRAND_NM, CATEGORY_CD, CATEGORY_NM FROM B) ON COLUMNS(*) INTO NAME C VALUE V)
  UNION ALL
  SELECT DISTINCT 'RECEIPT_LINES' AS T, C, V FROM (UNPIVOT (SELECT RECEIPT_ID, TTL_BONUS_PTS_EARN_RSN, RECEIPT_STATUS, USER_ID, ITEM_BARCODE, BRAND_CD, COMPETITOR_REWARD_GRP, ITEM_DESC, ITEM_NBR_TXT, METABRITE_CAMPAIGN_ID, FETCH_REVIEW_NEED_RSN, ORGNL_METABRITE_BARCODE, ORGNL_METABRITE_DESC, ORGNL_RECEIPT_ITEM_TXT, PARTNER_ITEM_ID, PTS_NOT_AWD_RSN, PTS_PAYER_ID, REWARD_GRP, REWARD_PROD_PARTNER_ID, USER_FLAGGED_BARCODE, USER_FLAGGED_DESC FROM L) ON COLUMNS(*) INTO NAME C VALUE V)
),
HELD AS (SELECT * FROM VALS WHERE trim(V, ' ') <> ''),
N AS (SELECT T, C, count(*) AS VALUE_CNT FROM HELD GROUP BY T, C)
SELECT A.T AS TABLE_NAME, A.C AS COLUMN_NAME, X.T AS IN_TABLE_NAME, X.C AS IN_COLUMN_NAME, any_value(VALUE_CNT) AS VALUE_CNT,
       count(*) AS SHARED_CNT, count(*) / any_value(VALUE_CNT) AS SHARE
FROM HELD A JOIN HELD X ON A.V = X.V AND (A.T <> X.T OR A.C <> X.C) JOIN N ON N.T = A.T AND N.C = A.C
GROUP BY A.T, A.C, X.T, X.C
