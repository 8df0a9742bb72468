"""Field specifications of the raw exports.

Each raw field is declared once, with the model column it becomes and its kind. The read schemas,
the typed projections and the quarantine of untypable values are all generated from these lists, so
a field is added or renamed in one place.

Kinds:
    text     upper-cased string, never trimmed
    flag     boolean, stored as 'Y', 'N' or null
    money    decimal text, stored as decimal(18,2); text that is not a plain number becomes null
    count    integer, stored as smallint; values outside its range become null
    instant  epoch milliseconds (UTC), stored as timestamp
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT = "text"
FLAG = "flag"
MONEY = "money"
COUNT = "count"
INSTANT = "instant"


@dataclass(frozen=True)
class Field:
    raw: str
    column: str
    kind: str


# Receipt header fields, in raw alphabetical order; the item list is handled separately.
RECEIPT_HEADER = (
    Field("_id", "RECEIPT_ID", TEXT),
    Field("bonusPointsEarned", "TTL_BONUS_PTS_EARN_QTY", COUNT),
    Field("bonusPointsEarnedReason", "TTL_BONUS_PTS_EARN_RSN", TEXT),
    Field("createDate", "EVENT_CREATE_UTC_TMS", INSTANT),
    Field("dateScanned", "SCAN_UTC_TMS", INSTANT),
    Field("finishedDate", "FINISH_UTC_TMS", INSTANT),
    Field("modifyDate", "MODIFY_UTC_TMS", INSTANT),
    Field("pointsAwardedDate", "PTS_AWD_UTC_TMS", INSTANT),
    Field("pointsEarned", "TTL_PTS_EARN_QTY", MONEY),
    Field("purchaseDate", "PURCH_UTC_TMS", INSTANT),
    Field("purchasedItemCount", "TTL_PURCH_ITEM_QTY", COUNT),
    Field("rewardsReceiptStatus", "RECEIPT_STATUS", TEXT),
    Field("totalSpent", "TTL_SPENT_AMT", MONEY),
    Field("userId", "USER_ID", TEXT),
)

ITEM_LIST = "rewardsReceiptItemList"

# Receipt item fields, in raw alphabetical order.
RECEIPT_ITEM = (
    Field("barcode", "ITEM_BARCODE", TEXT),
    Field("brandCode", "BRAND_CD", TEXT),
    Field("competitiveProduct", "COMPETITIVE_PROD_IND", FLAG),
    Field("competitorRewardsGroup", "COMPETITOR_REWARD_GRP", TEXT),
    Field("deleted", "DELETED_IND", FLAG),
    Field("description", "ITEM_DESC", TEXT),
    Field("discountedItemPrice", "ITEM_DISCNT_PRICE", MONEY),
    Field("finalPrice", "ITEM_FINAL_PRICE", MONEY),
    Field("itemNumber", "ITEM_NBR_TXT", TEXT),
    Field("itemPrice", "ITEM_PRICE", MONEY),
    Field("metabriteCampaignId", "METABRITE_CAMPAIGN_ID", TEXT),
    Field("needsFetchReview", "FETCH_REVIEW_NEED_IND", FLAG),
    Field("needsFetchReviewReason", "FETCH_REVIEW_NEED_RSN", TEXT),
    Field("originalFinalPrice", "ITEM_ORGNL_FINAL_PRICE", MONEY),
    Field("originalMetaBriteBarcode", "ORGNL_METABRITE_BARCODE", TEXT),
    Field("originalMetaBriteDescription", "ORGNL_METABRITE_DESC", TEXT),
    Field("originalMetaBriteItemPrice", "ORGNL_METABRITE_ITEM_PRICE", MONEY),
    Field("originalMetaBriteQuantityPurchased", "ORGNL_METABRITE_PURCH_QTY", COUNT),
    Field("originalReceiptItemText", "ORGNL_RECEIPT_ITEM_TXT", TEXT),
    Field("partnerItemId", "PARTNER_ITEM_ID", TEXT),
    Field("pointsEarned", "ITEM_PTS_EARN_QTY", MONEY),
    Field("pointsNotAwardedReason", "PTS_NOT_AWD_RSN", TEXT),
    Field("pointsPayerId", "PTS_PAYER_ID", TEXT),
    Field("preventTargetGapPoints", "PREVENT_TARGET_GAP_PTS_IND", FLAG),
    Field("priceAfterCoupon", "PRICE_AFTER_COUPON", MONEY),
    Field("quantityPurchased", "PURCH_QTY", COUNT),
    Field("rewardsGroup", "REWARD_GRP", TEXT),
    Field("rewardsProductPartnerId", "REWARD_PROD_PARTNER_ID", TEXT),
    Field("targetPrice", "TARGET_PRICE", MONEY),
    Field("userFlaggedBarcode", "USER_FLAGGED_BARCODE", TEXT),
    Field("userFlaggedDescription", "USER_FLAGGED_DESC", TEXT),
    Field("userFlaggedNewItem", "USER_FLAGGED_NEW_ITEM_IND", FLAG),
    Field("userFlaggedPrice", "USER_FLAGGED_PRICE", MONEY),
    Field("userFlaggedQuantity", "USER_FLAGGED_QTY", COUNT),
)

USER = (
    Field("_id", "USER_ID", TEXT),
    Field("active", "ACTIVE_IND", FLAG),
    Field("role", "ROLE", TEXT),
    Field("state", "STATE_CD", TEXT),
    Field("signUpSource", "SIGN_UP_SRC", TEXT),
    Field("createdDate", "CREATE_UTC_TMS", INSTANT),
    Field("lastLogin", "LAST_LOGIN_UTC_TMS", INSTANT),
)

BRAND = (
    Field("_id", "BRAND_ID", TEXT),
    Field("barcode", "ITEM_BARCODE", TEXT),
    Field("cpg_id", "CPG", TEXT),
    Field("brandCode", "BRAND_CD", TEXT),
    Field("name", "BRAND_NM", TEXT),
    Field("categoryCode", "CATEGORY_CD", TEXT),
    Field("category", "CATEGORY_NM", TEXT),
    Field("topBrand", "TOP_BRAND_IND", FLAG),
)

ITEM_POS = "ITEM_POS"

# Column order of the receipt summary: one row per distinct typed header.
SUMMARY_COLUMNS = (
    "RECEIPT_ID", "USER_ID", "RECEIPT_STATUS", "TTL_PURCH_ITEM_QTY", "TTL_SPENT_AMT",
    "TTL_PTS_EARN_QTY", "TTL_BONUS_PTS_EARN_QTY", "TTL_BONUS_PTS_EARN_RSN", "PURCH_UTC_TMS",
    "EVENT_CREATE_UTC_TMS", "SCAN_UTC_TMS", "MODIFY_UTC_TMS", "FINISH_UTC_TMS", "PTS_AWD_UTC_TMS",
)

# Column order of the receipt detail: a line key, receipt context, brand, then item fields.
DETAIL_COLUMNS = (
    "RECEIPT_DTL_ID", "RECEIPT_ID", "USER_ID", "RECEIPT_STATUS", "ITEM_BARCODE", "BRAND_NM",
    "CATEGORY_NM", "ITEM_DESC", "ITEM_NBR_TXT", "PURCH_QTY", "ITEM_PRICE", "ITEM_DISCNT_PRICE",
    "PRICE_AFTER_COUPON", "ITEM_FINAL_PRICE", "TARGET_PRICE", "PTS_PAYER_ID", "ITEM_PTS_EARN_QTY",
    "PTS_NOT_AWD_RSN", "REWARD_GRP", "REWARD_PROD_PARTNER_ID", "PARTNER_ITEM_ID",
    "COMPETITIVE_PROD_IND", "COMPETITOR_REWARD_GRP", "METABRITE_CAMPAIGN_ID",
    "ORGNL_METABRITE_BARCODE", "ORGNL_METABRITE_DESC", "ORGNL_METABRITE_ITEM_PRICE",
    "ORGNL_METABRITE_PURCH_QTY", "ORGNL_RECEIPT_ITEM_TXT", "ITEM_ORGNL_FINAL_PRICE",
    "PREVENT_TARGET_GAP_PTS_IND", "DELETED_IND", "USER_FLAGGED_BARCODE", "USER_FLAGGED_DESC",
    "USER_FLAGGED_NEW_ITEM_IND", "USER_FLAGGED_PRICE", "USER_FLAGGED_QTY", "FETCH_REVIEW_NEED_IND",
    "FETCH_REVIEW_NEED_RSN", "PURCH_UTC_TMS", "EVENT_CREATE_UTC_TMS", "SCAN_UTC_TMS",
    "MODIFY_UTC_TMS", "FINISH_UTC_TMS", "PTS_AWD_UTC_TMS",
)

FLAG_COLUMNS = tuple(f.column for f in RECEIPT_ITEM if f.kind == FLAG)

LINE_COLUMNS = tuple(f.column for f in RECEIPT_HEADER) + tuple(f.column for f in RECEIPT_ITEM) + (ITEM_POS,)
USER_COLUMNS = tuple(f.column for f in USER)
BRAND_COLUMNS = tuple(f.column for f in BRAND)


def _raw_type(kind: str, header: bool) -> T.DataType:
    if kind == INSTANT:
        return T.LongType()
    if kind == FLAG:
        return T.BooleanType()
    if kind == COUNT and header:
        return T.LongType()
    return T.StringType()


def item_schema() -> T.StructType:
    """Schema used to parse one item object.

    Every item leaf is read as text: JSON numbers and booleans land in a string field as their
    literal text, so a malformed value never nulls its neighbours and the raw text stays available
    for the quarantine report.
    """
    return T.StructType([T.StructField(f.raw, T.StringType(), True) for f in RECEIPT_ITEM])


def item_list_schema() -> T.ArrayType:
    return T.ArrayType(item_schema(), True)


def receipt_schema(items_as_text: bool = True) -> T.StructType:
    """Declared schema of the raw receipt export (flat ids, epoch-millisecond instants)."""
    fields = [T.StructField(f.raw, _raw_type(f.kind, True), True) for f in RECEIPT_HEADER]
    items = T.StringType() if items_as_text else item_list_schema()
    fields.append(T.StructField(ITEM_LIST, items, True))
    return T.StructType(sorted(fields, key=lambda f: f.name))


def user_schema() -> T.StructType:
    return T.StructType([T.StructField(f.raw, _raw_type(f.kind, True), True) for f in USER])


def brand_schema() -> T.StructType:
    fields = [T.StructField(f.raw, _raw_type(f.kind, True), True) for f in BRAND]
    fields.append(T.StructField("cpg_ref", T.StringType(), True))
    return T.StructType(fields)


def brand_parent_schema() -> T.StructType:
    return T.StructType([
        T.StructField("brand_name", T.StringType(), True),
        T.StructField("parent_name", T.StringType(), True),
    ])
