SELECT 'RECEIPT_LINES' AS TABLE_NAME, count(*) AS ROW_COUNT FROM L
UNION ALL SELECT 'USERS', count(*) FROM U
UNION ALL SELECT 'BRANDS', count(*) FROM B
UNION ALL SELECT 'RECEIPT_SUMMARY', count(*) FROM S
UNION ALL SELECT 'RECEIPT_DETAIL', count(*) FROM D
