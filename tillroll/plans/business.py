"""Business questions over the receipt model.

Inputs are model relations: ``detail`` is the receipt detail (D) or the enriched lines it is made of
(the line key is not needed here), ``summary`` the receipt summary (S), ``latest`` the current
version of each receipt, ``user_rows`` the typed users (U), ``one_user`` one record per user id.

Aggregations are written so that Spark combines rows on every task before a shuffle. Where a fact
meets the user dimension, the fact is first reduced to one row per user (and per brand or month),
so an account that owns a large share of all receipts reaches the join as a handful of rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import broadcast_if_small, top_k_per_group
from tillroll.sources.sinks import stage

SPEND = "decimal(34,2)"
DEFAULT_STATUSES = ("FINISHED", "REJECTED")
DEFAULT_AS_OF = dt.date(2021, 4, 1)


def known_brand_rows(detail: DataFrame) -> DataFrame:
    """Detail rows with a brand, with the UTC scan month and the line spend."""
    return detail.where(F.col("BRAND_NM").isNotNull()).select(
        "*", C.utc_month("SCAN_UTC_TMS").alias("MNTH_DT"), C.line_spend().alias("__spend")
    )


def _sum_spend(col="__spend", name="TTL_SPEND"):
    return F.sum(col).cast(SPEND).alias(name)


def top_brands_by_month(detail: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` brands with the greatest spend in each scan month."""
    monthly = known_brand_rows(detail).groupBy("MNTH_DT", "BRAND_NM").agg(_sum_spend())
    top = top_k_per_group(
        monthly, ["MNTH_DT"], [F.col("TTL_SPEND").desc_nulls_last(), F.col("BRAND_NM").asc()], k
    )
    return top.select("MNTH_DT", "BRAND_NM", "TTL_SPEND").orderBy(
        F.col("MNTH_DT").desc(), F.col("TTL_SPEND").desc_nulls_last(), F.col("BRAND_NM").asc()
    )


def avg_spend_by_status(summary: DataFrame, statuses=DEFAULT_STATUSES) -> DataFrame:
    """Mean receipt total per listed status, six decimals, rounded half up."""
    return (
        summary.where(F.col("RECEIPT_STATUS").isin(list(statuses)))
        .groupBy("RECEIPT_STATUS")
        .agg(F.avg("TTL_SPENT_AMT").cast("decimal(22,6)").alias("AVG_SPEND"))
    )


def items_by_status(summary: DataFrame, statuses=DEFAULT_STATUSES) -> DataFrame:
    """Sum and mean of the stated item count per listed status."""
    return (
        summary.where(F.col("RECEIPT_STATUS").isin(list(statuses)))
        .groupBy("RECEIPT_STATUS")
        .agg(
            F.sum("TTL_PURCH_ITEM_QTY").cast("bigint").alias("TTL_ITEMS_PURCH"),
            F.avg("TTL_PURCH_ITEM_QTY").cast("double").alias("AVG_ITEMS_PURCH"),
        )
    )


def signup_cohort(user_rows: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """User records whose UTC sign-up day is strictly after ``as_of`` minus ``months`` months."""
    as_of = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return user_rows.where(C.utc_day("CREATE_UTC_TMS") > F.add_months(as_of, -months))


def new_user_brand_spend(detail: DataFrame, user_rows: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Spend per brand on receipts of recent sign-ups; each matching user record counts once."""
    per_user = known_brand_rows(detail).groupBy("USER_ID", "BRAND_NM").agg(F.sum("__spend").alias("__s"))
    records = signup_cohort(user_rows, as_of, months).groupBy("USER_ID").agg(F.count(F.lit(1)).alias("__k"))
    joined = per_user.join(records, "USER_ID")
    return (
        joined.groupBy("BRAND_NM")
        .agg(F.sum(F.col("__s") * F.col("__k")).cast(SPEND).alias("TTL_SPEND"))
        .orderBy(F.col("TTL_SPEND").desc_nulls_last(), F.col("BRAND_NM").asc())
    )


def new_user_brand_transactions(
    detail: DataFrame, user_rows: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6
) -> DataFrame:
    """Distinct receipts per brand among recent sign-ups."""
    triples = known_brand_rows(detail).select("USER_ID", "BRAND_NM", "RECEIPT_ID").distinct()
    cohort_ids = signup_cohort(user_rows, as_of, months).select("USER_ID").distinct()
    return (
        triples.join(cohort_ids, "USER_ID", "left_semi")
        .groupBy("BRAND_NM")
        .agg(F.count_distinct("RECEIPT_ID").alias("TRANS_CNT"))
        .orderBy(F.col("TRANS_CNT").desc(), F.col("BRAND_NM").asc())
    )


_METRICS = {"receipts": "RECEIPT_CNT", "units": "UNITS", "spend": "TTL_SPEND"}


def top_brands_latest_month(detail: DataFrame, metric: str = "receipts", k: int = 5) -> DataFrame:
    """Top ``k`` brands of the latest scan month that has a known brand."""
    if metric not in _METRICS:
        raise ValueError(f"metric must be one of {sorted(_METRICS)}")
    # Every month is aggregated and ranked; the latest is then picked from one row per month, so the
    # lines are read once.
    per_brand = known_brand_rows(detail).groupBy("MNTH_DT", "BRAND_NM").agg(
        F.count_distinct("RECEIPT_ID").alias("RECEIPT_CNT"),
        F.sum("PURCH_QTY").cast("bigint").alias("UNITS"),
        _sum_spend(),
    )
    ranked = top_k_per_group(
        per_brand,
        ["MNTH_DT"],
        [F.col(_METRICS[metric]).desc_nulls_last(), F.col("TTL_SPEND").desc_nulls_last(), F.col("BRAND_NM").asc()],
        k,
        rank_col="RANK",
    )
    columns = ["RANK", "BRAND_NM", "RECEIPT_CNT", "UNITS", "TTL_SPEND"]
    months = ranked.groupBy("MNTH_DT").agg(F.collect_list(F.struct(*columns)).alias("__top"))
    latest = months.orderBy(F.col("MNTH_DT").desc_nulls_last()).limit(1)
    return latest.select("MNTH_DT", F.inline("__top")).orderBy("RANK")


def monthly_brand_ranks(detail: DataFrame) -> DataFrame:
    """Every brand of every month ranked by distinct receipts, ties by name."""
    counts = known_brand_rows(detail).groupBy("MNTH_DT", "BRAND_NM").agg(
        F.count_distinct("RECEIPT_ID").alias("RECEIPT_CNT")
    )
    w = Window.partitionBy("MNTH_DT").orderBy(F.col("RECEIPT_CNT").desc(), F.col("BRAND_NM").asc())
    return counts.withColumn("RANK", F.row_number().over(w))


def brand_rank_change(detail: DataFrame, k: int = 5) -> DataFrame:
    """Each month's top ``k`` brands with their rank in the previous calendar month."""
    months = Window.partitionBy("BRAND_NM").orderBy("MNTH_DT")
    follows = F.lag("MNTH_DT").over(months) == F.add_months("MNTH_DT", -1)
    ranks = monthly_brand_ranks(detail).withColumn("PREV_RANK", F.when(follows, F.lag("RANK").over(months)))
    return (
        ranks.where(F.col("RANK") <= k)
        .select(
            "MNTH_DT", "BRAND_NM", "RECEIPT_CNT", F.col("RANK").cast("int").alias("RANK"),
            F.col("PREV_RANK").cast("int").alias("PREV_RANK"),
            (F.col("PREV_RANK") - F.col("RANK")).cast("int").alias("RANK_CHANGE"),
        )
        .orderBy(F.col("MNTH_DT").desc(), "RANK")
    )


def brand_monthly_metrics(detail: DataFrame) -> DataFrame:
    """Receipts, lines, units, spend and buyers per scan month and brand."""
    # Two distinct counts multiply the rows they read, so lines are first added up per receipt.
    per_receipt = known_brand_rows(detail).groupBy("MNTH_DT", "BRAND_NM", "RECEIPT_ID", "USER_ID").agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("PURCH_QTY").alias("__units"), F.sum("__spend").alias("__spend")
    )
    return per_receipt.groupBy("MNTH_DT", "BRAND_NM").agg(
        F.count_distinct("RECEIPT_ID").alias("RECEIPT_CNT"),
        F.sum("__lines").alias("LINE_CNT"),
        F.sum("__units").cast("bigint").alias("UNITS"),
        _sum_spend(),
        F.count_distinct("USER_ID").alias("USER_CNT"),
    )


def brand_repeat_purchase(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Per brand: buyers, purchases, buyers who came back and the median days between purchases.

    A purchase is a user, a brand and a UTC scan day, however many lines or receipts that day has.
    ``brand_rows`` hold one record per barcode; lines without a user or a known brand do not count.
    """
    names = brand_rows.where("ITEM_BARCODE is not null and BRAND_NM is not null").select("ITEM_BARCODE", "BRAND_NM")
    days = (
        lines.where(F.col("USER_ID").isNotNull()).join(broadcast_if_small(names), "ITEM_BARCODE")
        .select("BRAND_NM", "USER_ID", C.utc_day("SCAN_UTC_TMS").alias("__day")).distinct()
    )
    visits = Window.partitionBy("BRAND_NM", "USER_ID").orderBy("__day")
    numbered = days.select(
        "BRAND_NM", F.row_number().over(visits).alias("__visit"),
        F.date_diff("__day", F.lag("__day").over(visits)).alias("__gap"),
    )
    buyers, back = F.count_if(F.col("__visit") == 1), F.count_if(F.col("__visit") == 2)
    return numbered.groupBy("BRAND_NM").agg(
        buyers.alias("BUYER_CNT"), F.count(F.lit(1)).alias("PURCHASE_CNT"), back.alias("REPEAT_BUYER_CNT"),
        (back / buyers).alias("REPEAT_RATE"), F.median("__gap").alias("MEDIAN_GAP_DAYS"),
    )


def brand_pairs_bought_together(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Pairs of brands on the same receipt: how many receipts, support, confidence both ways and lift.

    ``brand_rows`` hold one record per barcode. A receipt counts once for a brand, whatever its lines.
    """
    names = brand_rows.where("ITEM_BARCODE is not null and BRAND_NM is not null").select("ITEM_BARCODE", "BRAND_NM")
    baskets = (
        lines.join(broadcast_if_small(names), "ITEM_BARCODE").groupBy("RECEIPT_ID")
        .agg(F.sort_array(F.collect_set("BRAND_NM")).alias("__all"))
    )
    # A brand paired with itself counts its receipts, a pair of nulls all receipts: one aggregation gives all three.
    firsts = baskets.select("__all", F.posexplode("__all").alias("__at", "A"))
    pairs = firsts.select("A", F.explode(F.slice("__all", F.col("__at") + 1, F.size("__all"))).alias("B"))
    total = baskets.select(F.lit(None).cast("string").alias("A"), F.lit(None).cast("string").alias("B"))
    counts = stage(pairs.union(total).groupBy("A", "B").agg(F.count(F.lit(1)).alias("N")), f"brand-pairs-{uuid.uuid4()}")
    single = counts.where("A = B")
    of_a, of_b = (single.select(F.col("A").alias(x), F.col("N").alias(f"N_{x}")) for x in "AB")
    receipts = counts.where("A is null").select(F.col("N").alias("N_ALL"))  # one row
    both = counts.where("A < B").join(of_a, "A").join(of_b, "B").join(F.broadcast(receipts))
    return both.select(
        F.col("A").alias("BRAND_NM_A"), F.col("B").alias("BRAND_NM_B"), F.col("N").alias("RECEIPT_CNT"),
        (F.col("N") / F.col("N_ALL")).alias("SUPPORT"), (F.col("N") / F.col("N_A")).alias("CONF_A_TO_B"),
        (F.col("N") / F.col("N_B")).alias("CONF_B_TO_A"),
        (F.col("N") * F.col("N_ALL") / (F.col("N_A") * F.col("N_B"))).alias("LIFT"),
    )


def points_reconciliation_by_partner(lines: DataFrame) -> DataFrame:
    """Line points against header points per points payer and rewards partner.

    A receipt counts, whole and once, under every pair that one of its lines has; null payers and partners
    are values of their own. Only receipts with points in the header and on some line are compared.
    """
    pair, points = ["PTS_PAYER_ID", "REWARD_PROD_PARTNER_ID"], "decimal(28,2)"
    per_receipt = lines.groupBy("RECEIPT_ID", *pair).agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("ITEM_PTS_EARN_QTY").alias("__pts"), F.max("TTL_PTS_EARN_QTY").alias("__head")
    )
    whole = per_receipt.withColumn("__body", F.sum("__pts").over(Window.partitionBy("RECEIPT_ID")))
    compared = F.col("__head").isNotNull() & F.col("__body").isNotNull()
    return whole.groupBy(*pair).agg(
        F.sum("__lines").alias("LINE_CNT"), F.sum("__pts").cast(points).alias("LINE_PTS"),
        F.count(F.lit(1)).alias("RECEIPT_CNT"), F.count_if(compared).alias("COMPARED_CNT"),
        F.count_if(compared & (F.col("__head") != F.col("__body"))).alias("MISMATCH_CNT"),
        F.sum(F.when(compared, F.col("__head"))).cast(points).alias("HEADER_PTS"),
        F.sum(F.when(compared, F.col("__body"))).cast("decimal(38,2)").alias("RECEIPT_LINE_PTS"),
    )


def status_monthly_summary(latest: DataFrame) -> DataFrame:
    """Receipts, spend and stated items per scan month and status, over current versions."""
    return (
        latest.withColumn("MNTH_DT", C.utc_month("SCAN_UTC_TMS"))
        .groupBy("MNTH_DT", "RECEIPT_STATUS")
        .agg(
            F.count(F.lit(1)).alias("RECEIPT_CNT"),
            F.sum("TTL_SPENT_AMT").cast("decimal(28,2)").alias("TTL_SPENT"),
            F.avg("TTL_SPENT_AMT").cast("decimal(22,6)").alias("AVG_SPENT"),
            F.sum("TTL_PURCH_ITEM_QTY").cast("bigint").alias("TTL_ITEMS"),
        )
    )


def category_spend_by_month(detail: DataFrame) -> DataFrame:
    """Spend and lines per scan month and brand category; unknown category is its own group."""
    return (
        detail.select(C.utc_month("SCAN_UTC_TMS").alias("MNTH_DT"), "CATEGORY_NM", C.line_spend().alias("__spend"))
        .groupBy("MNTH_DT", "CATEGORY_NM")
        .agg(F.count(F.lit(1)).alias("LINE_CNT"), _sum_spend())
    )


def brand_matched_lines(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Lines inner-joined to every brand record with their barcode (brands broadcast when small)."""
    b = brand_rows.where(F.col("ITEM_BARCODE").isNotNull()).select(
        "ITEM_BARCODE", "BRAND_ID", "CPG", "TOP_BRAND_IND"
    )
    return lines.join(broadcast_if_small(b), "ITEM_BARCODE").select(
        "*", C.utc_month("SCAN_UTC_TMS").alias("MNTH_DT"), C.line_spend().alias("__spend")
    )


def cpg_spend_by_month(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Spend, brands and receipts per scan month and owning company of the matched brand."""
    return brand_matched_lines(lines, brand_rows).groupBy("MNTH_DT", "CPG").agg(
        _sum_spend(),
        F.count_distinct("BRAND_ID").alias("BRAND_CNT"),
        F.count_distinct("RECEIPT_ID").alias("RECEIPT_CNT"),
    )


def top_brand_spend_share(lines: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Share of brand-matched spend going to brands flagged as top brands, per scan month."""
    zero = F.lit(0).cast(SPEND)
    agg = brand_matched_lines(lines, brand_rows).groupBy("MNTH_DT").agg(
        F.coalesce(F.sum("__spend").cast(SPEND), zero).alias("KNOWN_SPEND"),
        F.coalesce(F.sum(F.when(F.col("TOP_BRAND_IND") == "Y", F.col("__spend"))).cast(SPEND), zero).alias("TOP_SPEND"),
    )
    return agg.withColumn("TOP_SHARE", C.ratio("TOP_SPEND", "KNOWN_SPEND"))


def user_activity_summary(latest: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Per receipt user: receipts, first and last scan, spend and whether the user is known."""
    per_user = (
        latest.where(F.col("USER_ID").isNotNull())
        .groupBy("USER_ID")
        .agg(
            F.count(F.lit(1)).alias("RECEIPT_CNT"),
            F.min("SCAN_UTC_TMS").alias("FIRST_SCAN_TMS"),
            F.max("SCAN_UTC_TMS").alias("LAST_SCAN_TMS"),
            F.sum("TTL_SPENT_AMT").cast("decimal(28,2)").alias("TTL_SPENT"),
        )
    )
    known = user_rows.select("USER_ID").distinct().withColumn("__known", F.lit(True))
    return per_user.join(known, "USER_ID", "left").select(
        "USER_ID", "RECEIPT_CNT", "FIRST_SCAN_TMS", "LAST_SCAN_TMS", "TTL_SPENT",
        F.when(F.col("__known"), F.lit("Y")).otherwise(F.lit("N")).alias("IS_KNOWN"),
    )


def state_spend_summary(latest: DataFrame, one_user: DataFrame) -> DataFrame:
    """Receipts, users and spend per user state; unknown users and states form the null group."""
    per_user = latest.groupBy("USER_ID").agg(
        F.count(F.lit(1)).alias("__r"), F.sum("TTL_SPENT_AMT").alias("__s")
    )
    states = one_user.select("USER_ID", C.trim_spaces("STATE_CD").alias("STATE_CD"))
    return (
        per_user.join(states, "USER_ID", "left")
        .groupBy("STATE_CD")
        .agg(
            F.sum("__r").cast("bigint").alias("RECEIPT_CNT"),
            F.count("USER_ID").alias("USER_CNT"),
            F.sum("__s").cast("decimal(28,2)").alias("TTL_SPENT"),
        )
    )


def signup_cohort_spend(latest: DataFrame, one_user: DataFrame) -> DataFrame:
    """Spend of known users by sign-up month cohort and scan month."""
    per_user_month = (
        latest.where(F.col("USER_ID").isNotNull())
        .withColumn("SCAN_MNTH", C.utc_month("SCAN_UTC_TMS"))
        .groupBy("USER_ID", "SCAN_MNTH")
        .agg(F.count(F.lit(1)).alias("__r"), F.sum("TTL_SPENT_AMT").alias("__s"))
    )
    cohorts = one_user.select("USER_ID", C.utc_month("CREATE_UTC_TMS").alias("COHORT_MNTH"))
    return (
        per_user_month.join(cohorts, "USER_ID")
        .groupBy("COHORT_MNTH", "SCAN_MNTH")
        .agg(
            F.count("USER_ID").alias("USER_CNT"),
            F.sum("__r").cast("bigint").alias("RECEIPT_CNT"),
            F.sum("__s").cast("decimal(28,2)").alias("TTL_SPENT"),
        )
    )


def review_reason_counts(lines: DataFrame) -> DataFrame:
    """Lines flagged for review, by receipt status and review reason."""
    return (
        lines.where(F.col("FETCH_REVIEW_NEED_IND") == "Y")
        .groupBy("RECEIPT_STATUS", "FETCH_REVIEW_NEED_RSN")
        .agg(F.count(F.lit(1)).alias("LINE_CNT"), F.count_distinct("RECEIPT_ID").alias("RECEIPT_CNT"))
    )


def bonus_points_by_reason(latest: DataFrame) -> DataFrame:
    """Bonus points, receipts and users per bonus reason, over current versions."""
    return (
        latest.where(F.col("TTL_BONUS_PTS_EARN_RSN").isNotNull())
        .groupBy("TTL_BONUS_PTS_EARN_RSN")
        .agg(
            F.count(F.lit(1)).alias("RECEIPT_CNT"),
            F.sum("TTL_BONUS_PTS_EARN_QTY").cast("bigint").alias("TTL_BONUS_PTS"),
            F.count_distinct("USER_ID").alias("USER_CNT"),
        )
    )


def approx_distinct_users_by_month(raw_receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct receipt users per scan month (HyperLogLog++), with exact row counts."""
    return (
        raw_receipts.select(
            C.utc_month(C.epoch_millis("dateScanned")).alias("MNTH_DT"), C.upper_text("userId").alias("__u")
        )
        .groupBy("MNTH_DT")
        .agg(
            F.approx_count_distinct("__u", rsd).cast("double").alias("APPROX_USER_CNT"),
            F.count(F.lit(1)).alias("RECEIPT_ROWS"),
        )
    )


def approx_spend_quantiles_by_status(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of receipt totals per status."""
    return (
        latest.where(F.col("RECEIPT_STATUS").isNotNull() & F.col("TTL_SPENT_AMT").isNotNull())
        .groupBy("RECEIPT_STATUS")
        .agg(
            F.count(F.lit(1)).alias("N"),
            F.percentile_approx(F.col("TTL_SPENT_AMT").cast("double"), 0.5, accuracy).alias("P50_SPENT"),
            F.percentile_approx(F.col("TTL_SPENT_AMT").cast("double"), 0.9, accuracy).alias("P90_SPENT"),
        )
    )


def finish_latency_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of hours from scan to finish, per scan month."""
    hours = (F.unix_micros("FINISH_UTC_TMS") - F.unix_micros("SCAN_UTC_TMS")) / F.lit(3_600_000_000.0)
    return (
        latest.where(F.col("SCAN_UTC_TMS").isNotNull() & F.col("FINISH_UTC_TMS").isNotNull())
        .select(C.utc_month("SCAN_UTC_TMS").alias("MNTH_DT"), hours.alias("__h"))
        .groupBy("MNTH_DT")
        .agg(
            F.count(F.lit(1)).alias("N"),
            F.percentile_approx("__h", 0.5, accuracy).alias("P50_HOURS"),
            F.percentile_approx("__h", 0.95, accuracy).alias("P95_HOURS"),
        )
    )
