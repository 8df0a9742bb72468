"""What people buy over time: shopping trips, purchases uploaded twice, and how many people a brand reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import broadcast_if_small

GAP_MINUTES = 30
MAX_HOURS = 24
#: Header and item columns that tell whether two receipts show one purchase.
PURCHASE_HEADER = ("USER_ID", "SCAN_UTC_TMS", "PURCH_UTC_TMS", "TTL_PTS_EARN_QTY")
PURCHASE_ITEMS = ("ITEM_BARCODE", "PURCH_QTY", "ITEM_FINAL_PRICE")
#: Sketches of 2**14 registers: counts are off by 0.8 % on average, and by 5 % in practice never.
SKETCH_SIZE = 14

MICROS_PER_MINUTE = 60_000_000


def shopping_trips(receipts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each user's scans grouped into trips: runs of scans with gaps of at most ``gap_minutes``.

    ``receipts`` hold one row for each receipt. The scans of a day make up trips first, whatever the user's number of
    receipts; a user's trips of all days are few, and those that run over midnight are then joined.
    """
    gap = F.lit(gap_minutes * MICROS_PER_MINUTE)

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("TRIP_START_TMS", "TRIP_END_TMS")
        since = F.unix_micros("TRIP_START_TMS") - F.unix_micros(F.lag("TRIP_END_TMS").over(in_order))
        numbered = rows.withColumn("new", F.when(since <= gap, 0).otherwise(1)).withColumn("trip", F.sum("new").over(in_order))
        return numbered.groupBy(*keys, "trip").agg(
            F.min("TRIP_START_TMS").alias("TRIP_START_TMS"), F.max("TRIP_END_TMS").alias("TRIP_END_TMS"),
            F.sum("RECEIPT_CNT").alias("RECEIPT_CNT"), F.sum("TTL_SPENT_AMT").cast("decimal(28,2)").alias("TTL_SPENT_AMT"),
        ).drop("trip")

    scans = receipts.where("USER_ID is not null and SCAN_UTC_TMS is not null").groupBy("USER_ID", "SCAN_UTC_TMS").agg(
        F.count(F.lit(1)).alias("RECEIPT_CNT"), F.sum("TTL_SPENT_AMT").alias("TTL_SPENT_AMT")
    )
    single = scans.select("USER_ID", C.utc_day("SCAN_UTC_TMS").alias("day"), F.col("SCAN_UTC_TMS").alias("TRIP_START_TMS"),
                          F.col("SCAN_UTC_TMS").alias("TRIP_END_TMS"), "RECEIPT_CNT", "TTL_SPENT_AMT")
    return joined(joined(single, ["USER_ID", "day"]).drop("day"), ["USER_ID"])


def rescanned_purchases(lines: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """Receipts that show the same purchase as one scanned before, and the first such receipt.

    ``lines`` are those of current receipts. Two receipts show one purchase if they hold the same items, with
    quantities and prices, and were bought at most ``max_hours`` apart.

    No pairs are made: popular baskets would give very many. Time is cut into blocks as long as the whole span
    around a purchase, so that its span covers the end of one block and the start of the next. The earliest scan in
    each part is a running minimum, from the block's end backwards and from its start forwards.
    """
    item = F.struct(C.trim_spaces("ITEM_BARCODE").alias("barcode"), "PURCH_QTY", "ITEM_FINAL_PRICE")
    baskets = lines.where("PURCH_UTC_TMS is not null").groupBy("RECEIPT_ID", *PURCHASE_HEADER).agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(item))), 256).alias("basket"), F.count(F.lit(1)).alias("ITEM_CNT"),
        F.count_if(C.trim_spaces("ITEM_BARCODE") != "").alias("coded"),
    ).where("coded > 0")
    scan = F.struct("SCAN_UTC_TMS", "RECEIPT_ID", "USER_ID").alias("scan")
    bought = F.unix_micros("PURCH_UTC_TMS")
    reach = F.lit(max_hours * 60 * MICROS_PER_MINUTE)
    # Each receipt stands at its purchase (0) and asks for the earliest scan from the start (1) and to the end (2) of its span.
    moments = F.explode(F.array(
        F.struct(F.lit(0).alias("role"), bought.alias("at")), F.struct(F.lit(1).alias("role"), (bought - reach).alias("at")),
        F.struct(F.lit(2).alias("role"), (bought + reach).alias("at")),
    )).alias("m")
    placed = baskets.select("RECEIPT_ID", "USER_ID", "ITEM_CNT", "TTL_PTS_EARN_QTY", "basket", scan, moments).select(
        "*", "m.role", "m.at", F.floor(F.col("m.at") / (2 * reach + 1)).alias("block")
    )
    present = F.when(F.col("role") == 0, F.col("scan"))
    block = Window.partitionBy("basket", "block")
    backwards, forwards = (block.orderBy(order, "role").rowsBetween(Window.unboundedPreceding, 0) for order in (F.desc("at"), F.asc("at")))
    earliest = placed.select(
        "RECEIPT_ID", "USER_ID", "ITEM_CNT", "TTL_PTS_EARN_QTY", "scan", "role",
        F.when(F.col("role") == 1, F.min(present).over(backwards)).when(F.col("role") == 2, F.min(present).over(forwards)).alias("first"),
    ).where("role > 0")
    found = earliest.groupBy("RECEIPT_ID", "USER_ID", "ITEM_CNT", "TTL_PTS_EARN_QTY", "scan").agg(F.min("first").alias("first"))
    return found.where(F.struct("first.SCAN_UTC_TMS", "first.RECEIPT_ID") < F.struct("scan.SCAN_UTC_TMS", "scan.RECEIPT_ID")).select(
        "RECEIPT_ID", F.col("first.RECEIPT_ID").alias("FIRST_RECEIPT_ID"), "ITEM_CNT",
        F.when(F.col("USER_ID") == F.col("first.USER_ID"), "Y").otherwise("N").alias("SAME_USER"), "TTL_PTS_EARN_QTY",
    )


def brand_month_buyers(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """A sketch of the buyers of each brand in each month: ``BRAND_NM``, ``MNTH_DT`` and ``BUYERS``.

    ``brand_rows`` hold one record per barcode. A sketch takes a few kilobytes, however many people it counts, and
    sketches of several months merge into that of the whole time.
    """
    names = brand_rows.where("ITEM_BARCODE is not null and BRAND_NM is not null").select("ITEM_BARCODE", "BRAND_NM")
    bought = lines.where("USER_ID is not null").join(broadcast_if_small(names), "ITEM_BARCODE")
    return bought.groupBy("BRAND_NM", C.utc_month("SCAN_UTC_TMS").alias("MNTH_DT")).agg(
        F.hll_sketch_agg("USER_ID", F.lit(SKETCH_SIZE)).alias("BUYERS")
    )


def brand_reach_by_period(month_buyers: DataFrame) -> DataFrame:
    """How many different people bought a brand in every span of months that starts and ends with a buyer.

    Reads the monthly sketches only. For each first month the later ones are merged one after the other, so that a
    span costs one merge, not one for each of its months.
    """
    first = month_buyers.select("BRAND_NM", F.col("MNTH_DT").alias("FROM_MNTH_DT"))
    spans = first.join(month_buyers.withColumnRenamed("MNTH_DT", "TO_MNTH_DT"), "BRAND_NM").where("FROM_MNTH_DT <= TO_MNTH_DT")
    so_far = Window.partitionBy("BRAND_NM", "FROM_MNTH_DT").orderBy("TO_MNTH_DT").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("BUYERS").over(so_far)
    return spans.select("BRAND_NM", "FROM_MNTH_DT", "TO_MNTH_DT", F.hll_sketch_estimate(merged).cast("double").alias("APPROX_BUYER_CNT"))
