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
R AS (SELECT W.NAME, W.ANC, W.DEPTH FROM W WHERE W.ANC NOT IN (SELECT NAME FROM P))
SELECT P.NAME, R.ANC AS ROOT_NM, CAST(R.DEPTH AS INTEGER) AS DEPTH FROM P LEFT JOIN R ON P.NAME = R.NAME
