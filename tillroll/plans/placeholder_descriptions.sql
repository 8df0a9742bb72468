SELECT 'ITEM NOT FOUND' AS PLACEHOLDER, count(*) FILTER (WHERE ITEM_DESC = 'ITEM NOT FOUND') AS LINE_CNT,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE ITEM_DESC = 'ITEM NOT FOUND') AS DOUBLE) / count(*) END AS LINE_FRAC,
       count(DISTINCT CASE WHEN ITEM_DESC = 'ITEM NOT FOUND' THEN RECEIPT_ID END) AS RECEIPT_CNT
FROM L
