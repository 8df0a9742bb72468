WITH RECURSIVE P AS (
  SELECT upper(trim(brand_name, ' ')) AS NAME, min(upper(trim(parent_name, ' '))) AS PARENT
  FROM brand_parents WHERE brand_name IS NOT NULL AND parent_name IS NOT NULL GROUP BY 1
),
N AS (SELECT count(*) AS CNT FROM P),
W AS (
  SELECT NAME, PARENT AS ANC, 1 AS DEPTH FROM P
  UNION ALL
  SELECT W.NAME, P.PARENT, W.DEPTH + 1 FROM W JOIN P ON W.ANC = P.NAME WHERE W.DEPTH <= (SELECT CNT FROM N)
),
R AS (SELECT P.NAME, W.ANC AS ROOT FROM P LEFT JOIN W ON P.NAME = W.NAME AND W.ANC NOT IN (SELECT NAME FROM P)),
K AS (
  SELECT D.BRAND_NM, upper(trim(D.BRAND_NM, ' ')) AS KEY, D.ITEM_FINAL_PRICE * D.PURCH_QTY AS SPEND
  FROM D WHERE D.BRAND_NM IS NOT NULL
)
SELECT CASE WHEN R.NAME IS NOT NULL THEN R.ROOT ELSE K.KEY END AS ROOT_NM,
       count(DISTINCT K.BRAND_NM) AS BRAND_CNT, CAST(sum(K.SPEND) AS DECIMAL(34,2)) AS TTL_SPEND
FROM K LEFT JOIN R ON K.KEY = R.NAME
GROUP BY 1
