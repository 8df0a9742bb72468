SELECT CAST(date_trunc('month', SCAN_UTC_TMS) AS DATE) AS MNTH_DT, count(*) AS LINE_CNT, count(ITEM_BARCODE) AS BARCODE_CNT,
       count(*) FILTER (WHERE ITEM_BARCODE IN (SELECT ITEM_BARCODE FROM B WHERE ITEM_BARCODE IS NOT NULL)) AS MATCHED_CNT,
       CAST(count(*) FILTER (WHERE ITEM_BARCODE IN (SELECT ITEM_BARCODE FROM B WHERE ITEM_BARCODE IS NOT NULL)) AS DOUBLE) / count(*) AS MATCH_RATE
FROM L GROUP BY 1
