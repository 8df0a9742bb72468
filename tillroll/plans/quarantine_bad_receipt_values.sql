WITH I AS (SELECT *, UNNEST(generate_series(1, len(__items))) AS __pos FROM RAW_ITEMS WHERE len(__items) > 0)
SELECT upper(_id) AS RECEIPT_ID, CAST(NULL AS INTEGER) AS ITEM_POS, 'bonusPointsEarned' AS FIELD_NAME, CAST("bonusPointsEarned" AS VARCHAR) AS RAW_VALUE
FROM receipts WHERE "bonusPointsEarned" IS NOT NULL AND TRY_CAST("bonusPointsEarned" AS SMALLINT) IS NULL
UNION ALL
SELECT upper(_id) AS RECEIPT_ID, CAST(NULL AS INTEGER) AS ITEM_POS, 'pointsEarned' AS FIELD_NAME, CAST("pointsEarned" AS VARCHAR) AS RAW_VALUE
FROM receipts WHERE "pointsEarned" IS NOT NULL AND NOT regexp_full_match(CAST("pointsEarned" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id) AS RECEIPT_ID, CAST(NULL AS INTEGER) AS ITEM_POS, 'purchasedItemCount' AS FIELD_NAME, CAST("purchasedItemCount" AS VARCHAR) AS RAW_VALUE
FROM receipts WHERE "purchasedItemCount" IS NOT NULL AND TRY_CAST("purchasedItemCount" AS SMALLINT) IS NULL
UNION ALL
SELECT upper(_id) AS RECEIPT_ID, CAST(NULL AS INTEGER) AS ITEM_POS, 'totalSpent' AS FIELD_NAME, CAST("totalSpent" AS VARCHAR) AS RAW_VALUE
FROM receipts WHERE "totalSpent" IS NOT NULL AND NOT regexp_full_match(CAST("totalSpent" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'discountedItemPrice', __items[__pos]."discountedItemPrice"
FROM I WHERE __items[__pos]."discountedItemPrice" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."discountedItemPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'finalPrice', __items[__pos]."finalPrice"
FROM I WHERE __items[__pos]."finalPrice" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."finalPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'itemPrice', __items[__pos]."itemPrice"
FROM I WHERE __items[__pos]."itemPrice" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."itemPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'originalFinalPrice', __items[__pos]."originalFinalPrice"
FROM I WHERE __items[__pos]."originalFinalPrice" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."originalFinalPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'originalMetaBriteItemPrice', __items[__pos]."originalMetaBriteItemPrice"
FROM I WHERE __items[__pos]."originalMetaBriteItemPrice" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."originalMetaBriteItemPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'originalMetaBriteQuantityPurchased', __items[__pos]."originalMetaBriteQuantityPurchased"
FROM I WHERE __items[__pos]."originalMetaBriteQuantityPurchased" IS NOT NULL AND TRY_CAST(__items[__pos]."originalMetaBriteQuantityPurchased" AS SMALLINT) IS NULL
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'pointsEarned', __items[__pos]."pointsEarned"
FROM I WHERE __items[__pos]."pointsEarned" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."pointsEarned" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'priceAfterCoupon', __items[__pos]."priceAfterCoupon"
FROM I WHERE __items[__pos]."priceAfterCoupon" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."priceAfterCoupon" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'quantityPurchased', __items[__pos]."quantityPurchased"
FROM I WHERE __items[__pos]."quantityPurchased" IS NOT NULL AND TRY_CAST(__items[__pos]."quantityPurchased" AS SMALLINT) IS NULL
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'targetPrice', __items[__pos]."targetPrice"
FROM I WHERE __items[__pos]."targetPrice" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."targetPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'userFlaggedPrice', __items[__pos]."userFlaggedPrice"
FROM I WHERE __items[__pos]."userFlaggedPrice" IS NOT NULL AND NOT regexp_full_match(CAST(__items[__pos]."userFlaggedPrice" AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT upper(_id), CAST(__pos AS INTEGER), 'userFlaggedQuantity', __items[__pos]."userFlaggedQuantity"
FROM I WHERE __items[__pos]."userFlaggedQuantity" IS NOT NULL AND TRY_CAST(__items[__pos]."userFlaggedQuantity" AS SMALLINT) IS NULL
