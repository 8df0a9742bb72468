WITH CL AS (
  SELECT DISTINCT L.* FROM L JOIN (SELECT RECEIPT_ID, max(MODIFY_UTC_TMS) AS M FROM H GROUP BY RECEIPT_ID) N
    ON L.RECEIPT_ID = N.RECEIPT_ID AND L.MODIFY_UTC_TMS = N.M
),
P AS (
  SELECT RECEIPT_ID, any_value(USER_ID) AS USER_ID, any_value(SCAN_UTC_TMS) AS SCAN, any_value(PURCH_UTC_TMS) AS BOUGHT,
         any_value(TTL_PTS_EARN_QTY) AS PTS, count(*) AS ITEM_CNT,
         list_sort(list(concat_ws('|', coalesce(trim(ITEM_BARCODE, ' '), 'null'), coalesce(CAST(PURCH_QTY AS VARCHAR), 'null'), coalesce(CAST(ITEM_FINAL_PRICE AS VARCHAR), 'null')))) AS ITEMS
  FROM CL WHERE PURCH_UTC_TMS IS NOT NULL GROUP BY RECEIPT_ID HAVING count(*) FILTER (trim(ITEM_BARCODE, ' ') <> '') > 0
)
SELECT A.RECEIPT_ID, arg_min(F.RECEIPT_ID, {'s': F.SCAN, 'r': F.RECEIPT_ID}) AS FIRST_RECEIPT_ID, any_value(A.ITEM_CNT) AS ITEM_CNT,
       CASE WHEN any_value(A.USER_ID) = arg_min({'u': F.USER_ID}, {'s': F.SCAN, 'r': F.RECEIPT_ID}).u THEN 'Y' ELSE 'N' END AS SAME_USER,
       any_value(A.PTS) AS TTL_PTS_EARN_QTY
FROM P A JOIN P F ON A.ITEMS = F.ITEMS AND abs(epoch_ms(A.BOUGHT) - epoch_ms(F.BOUGHT)) <= 24 * 3600000 AND (F.SCAN, F.RECEIPT_ID) < (A.SCAN, A.RECEIPT_ID)
GROUP BY A.RECEIPT_ID
