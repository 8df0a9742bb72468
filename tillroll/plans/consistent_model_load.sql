WITH CL AS (
  SELECT DISTINCT L.* FROM L JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) N
    ON L.RECEIPT_ID = N.RECEIPT_ID AND L.MODIFY_UTC_TMS = N.M
),
KNOWN AS (SELECT DISTINCT nullif(trim(USER_ID, ' '), '') AS ID FROM U WHERE trim(USER_ID, ' ') <> ''),
NAMED AS (SELECT DISTINCT trim(USER_ID, ' ') AS ID FROM LV WHERE trim(USER_ID, ' ') <> ''),
OWNED AS (SELECT DISTINCT trim(ITEM_BARCODE, ' ') AS ID FROM B WHERE trim(ITEM_BARCODE, ' ') <> ''),
SOLD AS (SELECT DISTINCT trim(ITEM_BARCODE, ' ') AS ID FROM CL WHERE trim(ITEM_BARCODE, ' ') <> '')
SELECT 'RECEIPTS' AS TABLE_NAME, count(*) AS ROW_COUNT, 0 AS ADDED_COUNT FROM LV
UNION ALL SELECT 'RECEIPT_LINES', count(*), 0 FROM CL
UNION ALL SELECT 'BRANDS', count(DISTINCT BRAND_ID), 0 FROM B
UNION ALL SELECT 'USERS', count(*), count(*) FILTER (KNOWN.ID IS NULL) FROM KNOWN FULL JOIN NAMED ON KNOWN.ID = NAMED.ID
UNION ALL SELECT 'PRODUCTS', count(*), count(*) FILTER (OWNED.ID IS NULL) FROM OWNED FULL JOIN SOLD ON OWNED.ID = SOLD.ID
