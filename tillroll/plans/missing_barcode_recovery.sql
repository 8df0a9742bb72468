WITH CL AS (
  SELECT DISTINCT L.* REPLACE (nullif(trim(L.ITEM_BARCODE, ' '), '') AS ITEM_BARCODE) FROM L
  JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) N ON L.RECEIPT_ID = N.RECEIPT_ID AND L.MODIFY_UTC_TMS = N.M
),
T AS (
  SELECT *, trim(regexp_replace(ITEM_DESC, '[\s\x0B\p{Z}]+', ' ', 'g')) AS D, trim(regexp_replace(USER_FLAGGED_DESC, '[\s\x0B\p{Z}]+', ' ', 'g')) AS UD,
         trim(regexp_replace(ORGNL_RECEIPT_ITEM_TXT, '[\s\x0B\p{Z}]+', ' ', 'g')) AS RT
  FROM CL
),
BY_DESC AS (SELECT D AS X, min(ITEM_BARCODE) AS C FROM T WHERE D NOT IN ('', 'ITEM NOT FOUND') GROUP BY D HAVING count(DISTINCT ITEM_BARCODE) = 1),
BY_TEXT AS (SELECT RT AS X, min(ITEM_BARCODE) AS C FROM T WHERE RT NOT IN ('', 'ITEM NOT FOUND') GROUP BY RT HAVING count(DISTINCT ITEM_BARCODE) = 1),
F AS (
  SELECT RECEIPT_ID, ITEM_POS, nullif(trim(ORGNL_METABRITE_BARCODE, ' '), '') AS A, BY_DESC.C AS B1, BY_TEXT.C AS C1, nullif(trim(USER_FLAGGED_BARCODE, ' '), '') AS D1
  FROM T LEFT JOIN BY_DESC ON T.UD = BY_DESC.X LEFT JOIN BY_TEXT ON T.RT = BY_TEXT.X WHERE ITEM_BARCODE IS NULL
),
R AS (SELECT RECEIPT_ID, ITEM_POS, coalesce(A, B1, C1, D1) AS FOUND_BARCODE,
             CASE WHEN A IS NOT NULL THEN 'ORIGINAL' WHEN B1 IS NOT NULL THEN 'USER_TEXT' WHEN C1 IS NOT NULL THEN 'RECEIPT_TEXT' WHEN D1 IS NOT NULL THEN 'USER_BARCODE' END AS FOUND_BY FROM F)
SELECT R.*, (SELECT arg_min({'n': BRAND_NM}, BRAND_ID).n FROM B WHERE trim(B.ITEM_BARCODE, ' ') = R.FOUND_BARCODE) AS BRAND_NM FROM R
