SELECT ITEM_DESC,
       nullif(regexp_replace(regexp_replace(ITEM_DESC, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'), '[\s\x0B\p{Z}]+', ' ', 'g'), '') AS CLEAN_DESC,
       count(*) AS LINE_CNT
FROM L WHERE ITEM_DESC IS NOT NULL GROUP BY ITEM_DESC
