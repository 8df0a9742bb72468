WITH UL AS (
  SELECT * FROM L
  WHERE ITEM_DESC IS NOT NULL
    AND (ITEM_BARCODE IS NULL OR ITEM_BARCODE NOT IN (SELECT ITEM_BARCODE FROM B WHERE ITEM_BARCODE IS NOT NULL))
),
PD AS (SELECT ITEM_DESC, count(*) AS LINE_CNT FROM UL GROUP BY ITEM_DESC),
NW AS (
  SELECT NAME, list_filter(regexp_split_to_array(upper(NAME), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS W
  FROM (SELECT DISTINCT trim(BRAND_NM, ' ') AS NAME FROM B WHERE BRAND_NM IS NOT NULL)
),
NK AS (SELECT NAME, array_to_string(W, ' ') AS KEY, len(W) AS NW, length(NAME) AS NC FROM NW WHERE len(W) BETWEEN 1 AND 4),
DW AS (SELECT ITEM_DESC, list_filter(regexp_split_to_array(upper(ITEM_DESC), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS W FROM PD),
G0 AS (SELECT ITEM_DESC, W, UNNEST(generate_series(1, len(W))) AS I FROM DW WHERE len(W) > 0),
G AS (
  SELECT DISTINCT G0.ITEM_DESC, array_to_string(list_slice(G0.W, G0.I, G0.I + K.N - 1), ' ') AS KEY
  FROM G0, (SELECT UNNEST([1, 2, 3, 4]) AS N) K
  WHERE G0.I + K.N - 1 <= len(G0.W)
),
BEST AS (
  SELECT ITEM_DESC, NAME FROM (
    SELECT G.ITEM_DESC, NK.NAME, row_number() OVER (PARTITION BY G.ITEM_DESC ORDER BY NK.NW DESC, NK.NC DESC, NK.NAME) AS RN
    FROM G JOIN NK ON G.KEY = NK.KEY
  ) WHERE RN = 1
)
SELECT PD.ITEM_DESC, BEST.NAME AS GUESSED_BRAND_NM, PD.LINE_CNT
FROM PD LEFT JOIN BEST ON PD.ITEM_DESC = BEST.ITEM_DESC
