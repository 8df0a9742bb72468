SELECT RECEIPT_STATUS, CAST(sum(TTL_PURCH_ITEM_QTY) AS BIGINT) AS TTL_ITEMS_PURCH,
       CAST(avg(TTL_PURCH_ITEM_QTY) AS DOUBLE) AS AVG_ITEMS_PURCH
FROM S WHERE RECEIPT_STATUS IN ('FINISHED', 'REJECTED') GROUP BY RECEIPT_STATUS
