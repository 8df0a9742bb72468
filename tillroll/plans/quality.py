"""Data-quality audits of the receipt model.

Each audit returns the offending rows or a small table of counts. Audits that compare a fact with a
dimension use semi and anti joins on distinct dimension keys: the brand side is a bounded reference
table and is broadcast after a size check; the user side grows with the data and is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions import spec
from tillroll.operators import anti_join, broadcast_if_small, semi_join
from tillroll.plans.model import item_count_of, receipt_headers

TEST_MARKER = "TEST"
DEFAULT_PLACEHOLDERS = ("ITEM NOT FOUND",)


def category_code_pairs(brand_rows: DataFrame) -> DataFrame:
    """Distinct (category name, category code) pairs, nulls included."""
    return brand_rows.select("CATEGORY_NM", "CATEGORY_CD").distinct()


def user_key_coverage(summary: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Distinct receipt users, how many are known users, and the missing fraction."""
    receipt_users = summary.where(F.col("USER_ID").isNotNull()).select("USER_ID").distinct()
    known = user_rows.select("USER_ID").distinct().withColumn("__m", F.lit(1))
    joined = receipt_users.join(known, "USER_ID", "left")
    counts = joined.agg(F.count(F.lit(1)).alias("user_cnt"), F.count("__m").alias("user_mtch_cnt"))
    return counts.select(
        "user_cnt", "user_mtch_cnt", (F.lit(1.0) - C.ratio("user_mtch_cnt", "user_cnt")).alias("pct_missing")
    )


def line_sums(detail: DataFrame) -> DataFrame:
    """Quantity, spend and points summed over all detail rows of each receipt id."""
    return detail.groupBy("RECEIPT_ID").agg(
        F.sum("PURCH_QTY").cast("bigint").alias("PURCH_QTY"),
        F.sum(C.line_spend("ITEM_FINAL_PRICE", "PURCH_QTY")).cast("decimal(34,2)").alias("TTL_PAID"),
        F.sum("ITEM_PTS_EARN_QTY").cast("decimal(28,2)").alias("PTS_EARN"),
    )


_PAIRS = (
    ("TTL_PURCH_ITEM_QTY", "PURCH_QTY"),
    ("TTL_SPENT_AMT", "TTL_PAID"),
    ("TTL_PTS_EARN_QTY", "PTS_EARN"),
)

RECONCILE_COLUMNS = (
    "RECEIPT_ID", "TTL_PURCH_ITEM_QTY", "PURCH_QTY", "TTL_SPENT_AMT", "TTL_PAID",
    "TTL_PTS_EARN_QTY", "PTS_EARN", "RECEIPT_STATUS",
)


def _headers_with_sums(summary: DataFrame, detail: DataFrame) -> DataFrame:
    return summary.join(line_sums(detail), "RECEIPT_ID", "left")


def _differs(a: str, b: str, null_safe: bool):
    if null_safe:
        return C.null_safe_differs(a, b)
    return F.coalesce(F.col(a) != F.col(b), F.lit(False))


def reconcile_receipt_totals(summary: DataFrame, detail: DataFrame, null_safe: bool = False) -> DataFrame:
    """Receipt headers whose stated quantity, spend or points differ from the sums of their lines.

    By default a comparison with a null side is not a difference; with ``null_safe`` a value present
    on one side only is.
    """
    cond = reduce(lambda x, y: x | y, [_differs(a, b, null_safe) for a, b in _PAIRS])
    return _headers_with_sums(summary, detail).where(cond).select(*RECONCILE_COLUMNS)


def reconcile_summary(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Receipts checked and mismatched, per measure and overall (null sides never mismatch)."""
    flags = [_differs(a, b, False) for a, b in _PAIRS]
    return _headers_with_sums(summary, detail).agg(
        F.count(F.lit(1)).alias("RECEIPTS_CHECKED"),
        F.count_if(flags[0]).alias("QTY_MISMATCH"),
        F.count_if(flags[1]).alias("SPEND_MISMATCH"),
        F.count_if(flags[2]).alias("POINTS_MISMATCH"),
        F.count_if(reduce(lambda x, y: x | y, flags)).alias("ANY_MISMATCH"),
    )


def duplicate_user_ids(user_rows: DataFrame) -> DataFrame:
    """User ids with more than one (already de-duplicated) record, and how many."""
    return (
        user_rows.groupBy("USER_ID")
        .agg(F.count(F.lit(1)).alias("RECORD_CNT"))
        .where(F.col("RECORD_CNT") > 1)
    )


def is_test_brand(marker: str = TEST_MARKER):
    """A brand whose code or name contains the marker (a substring, so FASTEST counts)."""
    return F.coalesce(F.col("BRAND_CD").contains(marker), F.lit(False)) | F.coalesce(
        F.col("BRAND_NM").contains(marker), F.lit(False)
    )


def test_brands(brand_rows: DataFrame, marker: str = TEST_MARKER) -> DataFrame:
    """Brand records that look like test data."""
    return brand_rows.where(is_test_brand(marker))


def test_brand_lines(lines: DataFrame, brand_rows: DataFrame, marker: str = TEST_MARKER) -> DataFrame:
    """Lines whose barcode belongs to a test brand; each line once."""
    return semi_join(lines, test_brands(brand_rows, marker).where(F.col("ITEM_BARCODE").isNotNull()), "ITEM_BARCODE")


def ambiguous_barcodes(brand_rows: DataFrame) -> DataFrame:
    """Barcodes (null forming its own group) tied to more than one brand id."""
    return (
        brand_rows.groupBy("ITEM_BARCODE")
        .agg(F.count_distinct("BRAND_ID").alias("BRAND_CNT"))
        .where(F.col("BRAND_CNT") > 1)
    )


def ambiguous_barcode_lines(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Lines carrying a barcode that belongs to several brand ids; each line once."""
    codes = ambiguous_barcodes(brand_rows).where(F.col("ITEM_BARCODE").isNotNull())
    return semi_join(lines, codes, "ITEM_BARCODE")


def blank_brand_codes(brand_rows: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs whose code is null or blank, code descending, nulls last."""
    return (
        brand_rows.where(F.col("BRAND_CD").isNull() | C.is_blank("BRAND_CD"))
        .select("BRAND_CD", "BRAND_NM")
        .distinct()
        .orderBy(F.col("BRAND_CD").desc_nulls_last(), F.col("BRAND_NM").asc_nulls_last())
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count, blank count and missing fraction of every column, in one pass over ``df``.

    All counts are computed by a single aggregation, then reshaped into one row per column.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    entries = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        blank = F.count_if(C.is_blank(c)) if name in string_cols else F.lit(0).cast("bigint")
        entries.append(F.struct(
            F.lit(name).alias("COLUMN_NAME"),
            F.count_if(c.isNull()).alias("NULL_CNT"),
            blank.alias("BLANK_CNT"),
        ))
    agg = df.agg(F.count(F.lit(1)).alias("ROW_CNT"), F.array(*entries).alias("__cols"))
    return agg.select(
        F.lit(table_name).alias("TABLE_NAME"), "ROW_CNT", F.inline("__cols")
    ).select(
        "TABLE_NAME", "COLUMN_NAME", "ROW_CNT", "NULL_CNT", "BLANK_CNT",
        C.ratio(F.col("NULL_CNT") + F.col("BLANK_CNT"), "ROW_CNT").alias("MISSING_FRAC"),
    )


def missing_profile(user_rows: DataFrame, brand_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Missing-value profile of the users, brands and receipt-lines relations."""
    return (
        column_profile(user_rows, "USERS")
        .unionByName(column_profile(brand_rows, "BRANDS"))
        .unionByName(column_profile(lines, "RECEIPT_LINES"))
    )


def known_barcodes(brand_rows: DataFrame) -> DataFrame:
    return brand_rows.where(F.col("ITEM_BARCODE").isNotNull()).select("ITEM_BARCODE").distinct()


def barcode_match_rate_by_month(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Share of lines per scan month whose barcode is known in the brands table."""
    known = broadcast_if_small(known_barcodes(brand_rows).withColumn("__m", F.lit(1)))
    return (
        lines.select("ITEM_BARCODE", C.utc_month("SCAN_UTC_TMS").alias("MNTH_DT"))
        .join(known, "ITEM_BARCODE", "left")
        .groupBy("MNTH_DT")
        .agg(
            F.count(F.lit(1)).alias("LINE_CNT"),
            F.count("ITEM_BARCODE").alias("BARCODE_CNT"),
            F.count("__m").alias("MATCHED_CNT"),
        )
        .withColumn("MATCH_RATE", C.ratio("MATCHED_CNT", "LINE_CNT"))
    )


def orphan_user_ids(summary: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Receipt user ids absent from the users table, with their number of distinct receipts."""
    per_user = (
        summary.where(F.col("USER_ID").isNotNull())
        .groupBy("USER_ID")
        .agg(F.count_distinct("RECEIPT_ID").alias("RECEIPT_CNT"))
    )
    return anti_join(per_user, user_rows, "USER_ID", max_rows=None)


def orphan_barcodes(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Receipt barcodes absent from the brands table, with line and receipt counts."""
    per_code = (
        lines.where(F.col("ITEM_BARCODE").isNotNull())
        .groupBy("ITEM_BARCODE")
        .agg(F.count(F.lit(1)).alias("LINE_CNT"), F.count_distinct("RECEIPT_ID").alias("RECEIPT_CNT"))
    )
    return anti_join(per_code, known_barcodes(brand_rows), "ITEM_BARCODE")


def _pair_counts(df: DataFrame, pairs) -> DataFrame:
    entries = [
        F.struct(
            F.lit(f"{a}={b}").alias("PAIR_NAME"),
            F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias("BOTH_SET_CNT"),
            F.count_if(F.col(a) == F.col(b)).alias("EQUAL_CNT"),
        )
        for a, b in pairs
    ]
    return df.agg(F.array(*entries).alias("__p")).select(F.inline("__p"))


def redundant_column_pairs(brand_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """How often columns that look redundant hold equal values when both are set."""
    out = _pair_counts(brand_rows, [("BRAND_CD", "ITEM_BARCODE")]).unionByName(
        _pair_counts(lines, [
            ("ITEM_DISCNT_PRICE", "ITEM_PRICE"),
            ("PRICE_AFTER_COUPON", "ITEM_PRICE"),
            ("ITEM_NBR_TXT", "ITEM_BARCODE"),
        ])
    )
    return out.withColumn("EQUAL_FRAC", C.ratio("EQUAL_CNT", "BOTH_SET_CNT"))


def brand_code_similarity(brand_rows: DataFrame, max_edits: int = 2) -> DataFrame:
    """Classes each brand code as MISSING, EQUAL to, CLOSE to or DIFFERENT from the brand name."""
    dist = F.levenshtein("BRAND_CD", "BRAND_NM")
    cls = (
        F.when(F.col("BRAND_CD").isNull() | C.is_blank("BRAND_CD"), F.lit("MISSING"))
        .when(F.col("BRAND_CD") == F.col("BRAND_NM"), F.lit("EQUAL"))
        .when(dist <= max_edits, F.lit("CLOSE"))
        .otherwise(F.lit("DIFFERENT"))
    )
    return brand_rows.select("BRAND_ID", "BRAND_CD", "BRAND_NM", cls.alias("CODE_CLASS"), dist.cast("int").alias("EDIT_DIST"))


def placeholder_descriptions(lines: DataFrame, placeholders=DEFAULT_PLACEHOLDERS) -> DataFrame:
    """Count and share of lines whose description is a placeholder, one row per placeholder.

    One aggregation over the lines computes every count at once; placeholders that never occur
    still get a row with zero counts.
    """
    values = list(dict.fromkeys(placeholders))
    desc = F.col("ITEM_DESC")
    entries = [
        F.struct(
            F.lit(v).alias("PLACEHOLDER"),
            F.count_if(desc == v).alias("LINE_CNT"),
            F.count_distinct(F.when(desc == v, F.col("RECEIPT_ID"))).alias("RECEIPT_CNT"),
        )
        for v in values
    ]
    agg = lines.agg(F.count(F.lit(1)).alias("__all"), F.array(*entries).alias("__p"))
    return agg.select("__all", F.inline("__p")).select(
        "PLACEHOLDER", "LINE_CNT", C.ratio("LINE_CNT", "__all").alias("LINE_FRAC"), "RECEIPT_CNT"
    )


def receipts_without_items(raw_receipts: DataFrame) -> DataFrame:
    """Receipt rows whose item list is null ('NULL') or has no elements ('EMPTY')."""
    n = item_count_of(raw_receipts)
    by_name = {f.column: f for f in spec.RECEIPT_HEADER}
    typed = {c: C.typed(by_name[c], F.col(f"`{by_name[c].raw}`")) for c in ("RECEIPT_ID", "RECEIPT_STATUS", "TTL_SPENT_AMT", "SCAN_UTC_TMS")}
    state = F.when(n.isNull(), F.lit("NULL")).when(n == 0, F.lit("EMPTY"))
    return raw_receipts.select(
        typed["RECEIPT_ID"], typed["RECEIPT_STATUS"], state.alias("LIST_STATE"), typed["TTL_SPENT_AMT"], typed["SCAN_UTC_TMS"]
    ).where(F.col("LIST_STATE").isNotNull())


def staff_ids(user_rows: DataFrame) -> DataFrame:
    return user_rows.where(F.col("ROLE") == "STAFF").select("USER_ID").distinct()


def staff_receipts(summary: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Receipt headers owned by an account with a staff record."""
    return semi_join(summary, staff_ids(user_rows), "USER_ID").select(
        "RECEIPT_ID", "USER_ID", "RECEIPT_STATUS", "TTL_SPENT_AMT", "SCAN_UTC_TMS"
    )


def duplicate_receipt_ids(raw_receipts: DataFrame) -> DataFrame:
    """Receipt ids on more than one raw row, with row and distinct-version counts."""
    return (
        raw_receipts.select(C.upper_text("_id").alias("RECEIPT_ID"), "modifyDate")
        .groupBy("RECEIPT_ID")
        .agg(F.count(F.lit(1)).alias("ROW_CNT"), F.count_distinct("modifyDate").alias("VERSION_CNT"))
        .where(F.col("ROW_CNT") > 1)
    )


_DATE_RULES = (
    ("PURCHASE_AFTER_SCAN", "PURCH_UTC_TMS", ">", "SCAN_UTC_TMS"),
    ("FINISH_BEFORE_SCAN", "FINISH_UTC_TMS", "<", "SCAN_UTC_TMS"),
    ("MODIFY_BEFORE_CREATE", "MODIFY_UTC_TMS", "<", "EVENT_CREATE_UTC_TMS"),
)


def date_order_violations(raw_receipts: DataFrame) -> DataFrame:
    """One row per receipt row and broken rule on the order of its instants."""
    headers = receipt_headers(raw_receipts)
    checks = []
    for rule, first, op, second in _DATE_RULES:
        broken = F.col(first) > F.col(second) if op == ">" else F.col(first) < F.col(second)
        checks.append(F.when(broken, F.struct(
            F.lit(rule).alias("RULE"), F.col(first).alias("FIRST_TMS"), F.col(second).alias("SECOND_TMS")
        )))
    found = headers.select("RECEIPT_ID", F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("__v"))
    return found.select("RECEIPT_ID", F.inline("__v"))


def login_before_signup(user_rows: DataFrame) -> DataFrame:
    """User records whose last login precedes account creation, with the gap in whole days."""
    gap = F.floor((F.unix_micros("CREATE_UTC_TMS") - F.unix_micros("LAST_LOGIN_UTC_TMS")) / F.lit(86_400_000_000))
    return user_rows.where(F.col("LAST_LOGIN_UTC_TMS") < F.col("CREATE_UTC_TMS")).select(
        *spec.USER_COLUMNS, gap.cast("bigint").alias("GAP_DAYS")
    )


def user_duplicate_conflicts(user_rows: DataFrame) -> DataFrame:
    """For user ids with several (de-duplicated) records: how many, and which columns disagree.

    A column disagrees when its records hold more than one value, null counting as a value (so a
    missing state next to 'IL' is a conflict). ``CONFLICT_COLUMNS`` lists those columns in table
    order, comma-separated. One aggregation per id, combined on every task before the shuffle.
    """
    cols = [c for c in spec.USER_COLUMNS if c != "USER_ID"]
    agg = user_rows.groupBy("USER_ID").agg(
        F.count(F.lit(1)).alias("RECORD_CNT"),
        *[F.count_distinct(F.struct(F.col(c))).alias(f"__{c}") for c in cols],
    )
    conflicts = F.concat_ws(",", *[F.when(F.col(f"__{c}") > 1, F.lit(c)) for c in cols])
    return agg.where(F.col("RECORD_CNT") > 1).select("USER_ID", "RECORD_CNT", conflicts.alias("CONFLICT_COLUMNS"))


VERSION_COMPARED = tuple(c for c in spec.SUMMARY_COLUMNS if c not in ("RECEIPT_ID", "MODIFY_UTC_TMS"))


def receipt_version_changes(raw_receipts: DataFrame) -> DataFrame:
    """What changed between consecutive versions of each receipt.

    Versions are the distinct typed headers of all raw rows of a receipt id (exact re-exports
    collapse first, in a partial aggregation), ordered by modify time, ties by the other columns.
    One row per consecutive pair: the two modify times, the two statuses and the header columns
    whose values differ (null against a value counts), comma-separated in table order. The window
    runs over distinct versions only, so a receipt re-exported many times stays small.
    """
    versions = receipt_headers(raw_receipts).select(*spec.SUMMARY_COLUMNS).distinct()
    order = [F.col("MODIFY_UTC_TMS").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in VERSION_COMPARED]]
    w = Window.partitionBy("RECEIPT_ID").orderBy(*order)
    prev = versions.select(
        "*", *[F.lag(c).over(w).alias(f"__prev_{c}") for c in ("MODIFY_UTC_TMS", *VERSION_COMPARED)],
        F.row_number().over(w).alias("__n"),
    )
    changed = F.concat_ws(",", *[
        F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in VERSION_COMPARED
    ])
    return prev.where(F.col("__n") > 1).select(
        "RECEIPT_ID",
        F.col("__prev_MODIFY_UTC_TMS").alias("FROM_MODIFY_TMS"),
        F.col("MODIFY_UTC_TMS").alias("TO_MODIFY_TMS"),
        F.col("__prev_RECEIPT_STATUS").alias("FROM_STATUS"),
        F.col("RECEIPT_STATUS").alias("TO_STATUS"),
        changed.alias("CHANGED_COLUMNS"),
    )
