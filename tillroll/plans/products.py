"""Products: what is known about a barcode from the receipts it was bought on.

The model has no product table. The brands table knows a part of the barcodes only, so a product takes its
description, prices and, where need be, its brand from its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import anti_join, broadcast_if_small
from tillroll.plans.repair import WHITESPACE_RUN, clean_text

#: Header and item columns of the lines that the catalog is made from.
LINE_HEADER = ("SCAN_UTC_TMS",)
LINE_ITEMS = ("ITEM_BARCODE", "BRAND_CD", "ITEM_DESC", "ITEM_FINAL_PRICE")

#: Item columns in which a missing barcode may be found.
RECOVERY_ITEMS = (
    "ITEM_BARCODE", "ITEM_DESC", "ORGNL_METABRITE_BARCODE", "ORGNL_RECEIPT_ITEM_TXT", "USER_FLAGGED_BARCODE", "USER_FLAGGED_DESC",
)

NO_DESCRIPTION = "ITEM NOT FOUND"


def _barcode(df: DataFrame) -> DataFrame:
    """Rows with a barcode, without the spaces around it."""
    return df.withColumn("ITEM_BARCODE", C.trim_spaces("ITEM_BARCODE")).where("ITEM_BARCODE <> ''")


def _most_frequent(counts: DataFrame, value: str) -> DataFrame:
    """The value with the greatest ``n`` for each barcode, ties to the smallest."""
    best = F.min(F.struct((-F.col("n")).alias("n"), value)).alias("best")
    return counts.groupBy("ITEM_BARCODE").agg(best).select("ITEM_BARCODE", f"best.{value}")


def brand_by_code(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """The brand that most lines of a barcode name: ``ITEM_BARCODE`` and ``BRAND_ID``.

    A line names a brand when its brand code equals the brand's code or name, letters and digits alone. Lines
    are counted by barcode and code before they meet the brands, so a popular product costs a few rows.
    """
    names = brand_rows.select("BRAND_ID", F.explode(F.array("BRAND_CD", "BRAND_NM")).alias("name"))
    names = names.select("BRAND_ID", C.letters_and_digits("name").alias("name")).where("name <> ''").distinct()
    codes = lines.select("ITEM_BARCODE", C.letters_and_digits("BRAND_CD").alias("name")).where("name <> ''")
    counted = codes.groupBy("ITEM_BARCODE", "name").agg(F.count(F.lit(1)).alias("n"))
    matched = counted.join(broadcast_if_small(names), "name").groupBy("ITEM_BARCODE", "BRAND_ID").agg(F.sum("n").alias("n"))
    return _most_frequent(matched, "BRAND_ID")


def product_catalog(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """One row for each barcode on ``lines``, which hold every line once.

    ``ITEM_DESC`` is its most frequent clean description. ``BRAND_SRC`` tells how the brand was found: by
    ``BARCODE``, or else by ``CODE`` (``brand_by_code``); it is null for an unknown brand. The lines are read
    several times, so give a stored table.
    """
    lines, brand_rows = _barcode(lines), brand_rows.withColumn("ITEM_BARCODE", C.trim_spaces("ITEM_BARCODE"))
    # By receipt first: a product on a large share of all receipts is added up by many tasks.
    ranges = {"MIN_PRICE": (F.min, "ITEM_FINAL_PRICE"), "MAX_PRICE": (F.max, "ITEM_FINAL_PRICE"),
              "FIRST_SCAN_TMS": (F.min, "SCAN_UTC_TMS"), "LAST_SCAN_TMS": (F.max, "SCAN_UTC_TMS")}
    receipts = lines.groupBy("ITEM_BARCODE", "RECEIPT_ID").agg(
        F.count(F.lit(1)).alias("n"), *[take(column).alias(name) for name, (take, column) in ranges.items()]
    )
    products = receipts.groupBy("ITEM_BARCODE").agg(
        F.sum("n").alias("LINE_CNT"), F.count(F.lit(1)).alias("RECEIPT_CNT"), *[take(name).alias(name) for name, (take, _) in ranges.items()]
    )
    described = lines.groupBy("ITEM_BARCODE", "ITEM_DESC").agg(F.count(F.lit(1)).alias("n"))
    cleaned = described.select("ITEM_BARCODE", clean_text("ITEM_DESC").alias("ITEM_DESC"), "n").where(F.col("ITEM_DESC") != NO_DESCRIPTION)
    descriptions = _most_frequent(cleaned.groupBy("ITEM_BARCODE", "ITEM_DESC").agg(F.sum("n").alias("n")), "ITEM_DESC")

    own = brand_rows.groupBy("ITEM_BARCODE").agg(F.min("BRAND_ID").alias("BRAND_ID")).where("ITEM_BARCODE is not null")
    by_code = brand_by_code(anti_join(lines, own, "ITEM_BARCODE"), brand_rows)
    found = own.withColumn("BRAND_SRC", F.lit("BARCODE")).unionByName(by_code.withColumn("BRAND_SRC", F.lit("CODE")))
    brands = brand_rows.select("BRAND_ID", "BRAND_NM", "CATEGORY_NM")
    return (
        products.join(descriptions, "ITEM_BARCODE", "left").join(found, "ITEM_BARCODE", "left")
        .join(broadcast_if_small(brands), "BRAND_ID", "left")
        .select("ITEM_BARCODE", "ITEM_DESC", "BRAND_ID", "BRAND_NM", "CATEGORY_NM", "BRAND_SRC", "MIN_PRICE", "MAX_PRICE",
                "LINE_CNT", "RECEIPT_CNT", "FIRST_SCAN_TMS", "LAST_SCAN_TMS")
    )


def _text(column: str) -> Column:
    """A text for comparison: no white space around it, single spaces inside; null if it tells nothing."""
    plain = F.trim(F.regexp_replace(column, WHITESPACE_RUN, " "))
    return F.when(~plain.isin("", NO_DESCRIPTION), plain)


def _barcode_of_text(lines: DataFrame, column: str, text: str, barcode: str) -> DataFrame:
    """The barcode of each text that stands with one barcode only."""
    known = lines.where("ITEM_BARCODE is not null").select(_text(column).alias(text), "ITEM_BARCODE").where(F.col(text).isNotNull())
    found = known.groupBy(text).agg(F.min("ITEM_BARCODE").alias(barcode), F.max("ITEM_BARCODE").alias("other"))
    return found.where(F.col(barcode) == F.col("other")).select(text, barcode)


def missing_barcode_recovery(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """A barcode for each line that came without one, from the first source that has it (``FOUND_BY``).

    ``ORIGINAL`` is the barcode that the line had at first. ``USER_TEXT`` and ``RECEIPT_TEXT`` are taken from lines that
    are described as the user says, or that have the same text on the receipt, if all of those agree.
    ``USER_BARCODE`` is what the user typed, the least reliable. ``lines`` hold every line once and are read three
    times, so give a stored table.
    """
    code = lambda name: F.nullif(C.trim_spaces(name), F.lit(""))
    lines = lines.withColumn("ITEM_BARCODE", code("ITEM_BARCODE"))
    missing = lines.where("ITEM_BARCODE is null").select(
        "RECEIPT_ID", "ITEM_POS", _text("USER_FLAGGED_DESC").alias("said"), _text("ORGNL_RECEIPT_ITEM_TXT").alias("printed"),
        code("ORGNL_METABRITE_BARCODE").alias("ORIGINAL"), code("USER_FLAGGED_BARCODE").alias("USER_BARCODE"),
    )
    with_texts = missing.join(_barcode_of_text(lines, "ITEM_DESC", "said", "USER_TEXT"), "said", "left").join(
        _barcode_of_text(lines, "ORGNL_RECEIPT_ITEM_TXT", "printed", "RECEIPT_TEXT"), "printed", "left"
    )
    sources = ("ORIGINAL", "USER_TEXT", "RECEIPT_TEXT", "USER_BARCODE")
    found = with_texts.select(
        "RECEIPT_ID", "ITEM_POS", F.coalesce(*sources).alias("FOUND_BARCODE"),
        F.coalesce(*[F.when(F.col(s).isNotNull(), s) for s in sources]).alias("FOUND_BY"),
    )
    names = brand_rows.groupBy(C.trim_spaces("ITEM_BARCODE").alias("FOUND_BARCODE")).agg(F.min(F.struct("BRAND_ID", "BRAND_NM")).alias("b"))
    named = names.where("FOUND_BARCODE is not null").select("FOUND_BARCODE", "b.BRAND_NM")
    return found.join(broadcast_if_small(named), "FOUND_BARCODE", "left").select("RECEIPT_ID", "ITEM_POS", "FOUND_BARCODE", "FOUND_BY", "BRAND_NM")
