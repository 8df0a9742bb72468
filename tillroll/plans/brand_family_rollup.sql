WITH P AS (
  SELECT upper(trim(brand_name, ' ')) AS NAME, min(upper(trim(parent_name, ' '))) AS PARENT
  FROM brand_parents WHERE brand_name IS NOT NULL AND parent_name IS NOT NULL GROUP BY 1
),
K AS (
  SELECT coalesce(P.PARENT, split_part(trim(D.BRAND_NM, ' '), ' ', 1)) AS FAMILY_NM, D.BRAND_NM,
         D.ITEM_FINAL_PRICE * D.PURCH_QTY AS SPEND
  FROM D LEFT JOIN P ON upper(trim(D.BRAND_NM, ' ')) = P.NAME WHERE D.BRAND_NM IS NOT NULL
)
SELECT 'BRAND' AS LEVEL, FAMILY_NM, BRAND_NM, CAST(sum(SPEND) AS DECIMAL(34,2)) AS TTL_SPEND FROM K GROUP BY 2, 3
UNION ALL
SELECT 'FAMILY', FAMILY_NM, NULL, CAST(sum(SPEND) AS DECIMAL(34,2)) FROM K GROUP BY 2
UNION ALL
SELECT 'ALL', NULL, NULL, CAST(sum(SPEND) AS DECIMAL(34,2)) FROM K
