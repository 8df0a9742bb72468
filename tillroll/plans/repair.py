"""Opt-in repairs of the receipt model.

None of these change the default model; each returns a repaired copy of a relation. All are
idempotent: applying a repair to its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions import spec
from tillroll.operators import anti_join, broadcast_if_small
from tillroll.plans import model, quality

# Characters that are neither letters nor digits, in any script.
NOT_ALNUM_EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
# Runs of white space (including no-break and other Unicode space separators).
WHITESPACE_RUN = r"[\s\x0B\p{Z}]+"


def users_one_per_id(raw_users: DataFrame) -> DataFrame:
    """One user row per id, chosen by the latest login, then the latest sign-up, then the smallest
    state, role, sign-up source and active flag (nulls first); ``RECORD_CNT`` counts the raw rows
    of the id, exact copies included.

    A single aggregation: the preferred record is the minimum of a struct whose leading fields
    encode the preference, computed partially on every task, so an id with many copies is folded
    before the shuffle.
    """
    typed = model.typed_users(raw_users)
    pref = F.struct(
        F.col("LAST_LOGIN_UTC_TMS").isNull().alias("k1"),
        (-F.unix_micros("LAST_LOGIN_UTC_TMS")).alias("k2"),
        F.col("CREATE_UTC_TMS").isNull().alias("k3"),
        (-F.unix_micros("CREATE_UTC_TMS")).alias("k4"),
        *[F.col(c) for c in ("STATE_CD", "ROLE", "SIGN_UP_SRC", "ACTIVE_IND", "CREATE_UTC_TMS", "LAST_LOGIN_UTC_TMS")],
    )
    best = typed.groupBy("USER_ID").agg(
        F.min(pref).alias("__b"), F.count(F.lit(1)).alias("RECORD_CNT")
    )
    return best.select(
        "USER_ID", *[F.col("__b").getField(c).alias(c) for c in spec.USER_COLUMNS if c != "USER_ID"], "RECORD_CNT"
    )


def default_flags(lines: DataFrame, flag_columns=spec.FLAG_COLUMNS) -> DataFrame:
    """Null indicator flags become 'N'; 'Y' and 'N' stay."""
    return lines.withColumns({c: F.coalesce(F.col(c), F.lit("N")) for c in flag_columns})


def fallback_last_login(user_rows: DataFrame) -> DataFrame:
    """A missing last login becomes the account creation time."""
    return user_rows.withColumn(
        "LAST_LOGIN_UTC_TMS", F.coalesce(F.col("LAST_LOGIN_UTC_TMS"), F.col("CREATE_UTC_TMS"))
    )


def resolve_ambiguous_barcodes(brand_rows: DataFrame) -> DataFrame:
    """Keeps, for each non-null barcode, the brand record with the smallest id; rows without a
    barcode are all kept. Joins on barcode then never fan out."""
    others = [c for c in spec.BRAND_COLUMNS if c != "BRAND_ID"]
    with_code = (
        brand_rows.where(F.col("ITEM_BARCODE").isNotNull())
        .groupBy("ITEM_BARCODE")
        .agg(F.min(F.struct("BRAND_ID", *[c for c in others if c != "ITEM_BARCODE"])).alias("__b"))
        .select(
            F.col("__b").getField("BRAND_ID").alias("BRAND_ID"),
            "ITEM_BARCODE",
            *[F.col("__b").getField(c).alias(c) for c in others if c != "ITEM_BARCODE"],
        )
    )
    without_code = brand_rows.where(F.col("ITEM_BARCODE").isNull())
    return with_code.select(*spec.BRAND_COLUMNS).unionByName(without_code.select(*spec.BRAND_COLUMNS))


def exclude_non_production(lines: DataFrame, brand_rows: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Drops lines of test brands and of staff accounts; lines of unknown brands or users stay."""
    test_codes = quality.test_brands(brand_rows).where(F.col("ITEM_BARCODE").isNotNull()).select("ITEM_BARCODE")
    kept = anti_join(lines, test_codes, "ITEM_BARCODE")
    return anti_join(kept, quality.staff_ids(user_rows), "USER_ID")


def backfill_category_codes(brand_rows: DataFrame) -> DataFrame:
    """Fills a null category code when the category name has exactly one known code."""
    lookup = (
        brand_rows.where(F.col("CATEGORY_NM").isNotNull() & F.col("CATEGORY_CD").isNotNull())
        .groupBy("CATEGORY_NM")
        .agg(F.count_distinct("CATEGORY_CD").alias("__n"), F.min("CATEGORY_CD").alias("__code"))
        .where(F.col("__n") == 1)
        .select("CATEGORY_NM", "__code")
    )
    joined = brand_rows.join(broadcast_if_small(lookup), "CATEGORY_NM", "left")
    return joined.select(
        *[
            F.coalesce(F.col("CATEGORY_CD"), F.col("__code")).alias("CATEGORY_CD") if c == "CATEGORY_CD" else F.col(c)
            for c in spec.BRAND_COLUMNS
        ]
    )


def clean_text(c) -> Column:
    """Strips leading and trailing characters that are neither letters nor digits, collapses runs
    of white space into one space, and gives null when nothing remains."""
    stripped = F.regexp_replace(C.col_of(c), NOT_ALNUM_EDGES, "")
    collapsed = F.regexp_replace(stripped, WHITESPACE_RUN, " ")
    return F.nullif(collapsed, F.lit(""))


def clean_descriptions(lines: DataFrame) -> DataFrame:
    """Distinct non-null descriptions with their clean form and number of lines."""
    return (
        lines.where(F.col("ITEM_DESC").isNotNull())
        .groupBy("ITEM_DESC")
        .agg(F.count(F.lit(1)).alias("LINE_CNT"))
        .select("ITEM_DESC", clean_text("ITEM_DESC").alias("CLEAN_DESC"), "LINE_CNT")
    )


def clean_receipt_detail(lines: DataFrame, brand_rows: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Receipt detail with every repair applied: production lines only, default flags, one brand
    per barcode (so exactly one row per surviving line) and clean descriptions."""
    kept = default_flags(exclude_non_production(lines, brand_rows, user_rows))
    kept = kept.withColumn("ITEM_DESC", clean_text("ITEM_DESC"))
    return model.receipt_detail(kept, resolve_ambiguous_barcodes(brand_rows))
