"""Why the totals in a receipt's header differ from its lines."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import broadcast_if_small

#: Each measure with its header column and the causes that change how its lines are added up.
MEASURES = {
    "QUANTITY": ("TTL_PURCH_ITEM_QTY", ("DELETED", "REPEATED", "SHARED_BARCODE")),
    "SPEND": ("TTL_SPENT_AMT", ("DELETED", "LINE_TOTAL", "LIST_PRICE", "REPEATED", "SHARED_BARCODE")),
    "POINTS": ("TTL_PTS_EARN_QTY", ("BONUS", "DELETED", "REPEATED", "SHARED_BARCODE")),
}
#: Header and item columns of the lines that are added up.
LINE_ITEMS = ("ITEM_BARCODE", "PURCH_QTY", "ITEM_FINAL_PRICE", "ITEM_PRICE", "ITEM_PTS_EARN_QTY", "DELETED_IND")
#: Causes that are no matter of a line: which lines count, and what the header adds.
ELSEWHERE = {"REPEATED", "BONUS"}
TOTAL = "decimal(38,2)"


def cause_sets(causes) -> list[tuple[str, ...]]:
    """All sets of causes, the smallest first and those of one size in the order of their joined names."""
    sets = [s for size in range(len(causes) + 1) for s in combinations(sorted(causes), size)]
    return sorted(sets, key=lambda s: (len(s), "+".join(s)))


def _amount(measure: str, causes) -> Column:
    """What a line adds to a measure under the given causes."""
    if measure == "SPEND":
        amount = F.col("ITEM_PRICE" if "LIST_PRICE" in causes else "ITEM_FINAL_PRICE")
        amount = amount if "LINE_TOTAL" in causes else amount * F.col("PURCH_QTY")
    else:
        amount = F.col("PURCH_QTY" if measure == "QUANTITY" else "ITEM_PTS_EARN_QTY")
    if "SHARED_BARCODE" not in causes:
        amount = amount * F.coalesce("brands", F.lit(1))
    if "DELETED" in causes:
        amount = F.when(F.coalesce(F.col("DELETED_IND") != "Y", F.lit(True)), amount)
    return amount.cast(TOTAL)


def _name(measure: str, causes) -> str:
    return "+".join([measure, *(c for c in causes if c not in ELSEWHERE)])


def _sums(lines: DataFrame, brands: DataFrame, name: str) -> DataFrame:
    """Every way to add up the lines of a receipt, in one aggregation: a struct ``name`` for each receipt."""
    ways = {_name(m, s): _amount(m, s) for m, (_, causes) in MEASURES.items() for s in cause_sets(set(causes) - ELSEWHERE)}
    added = lines.join(brands, "ITEM_BARCODE", "left").groupBy("RECEIPT_ID").agg(*[F.sum(a).alias(w) for w, a in ways.items()])
    return added.select("RECEIPT_ID", F.struct(*[f"`{w}`" for w in ways]).alias(name))


def totals_mismatch_causes(summary: DataFrame, lines: DataFrame, current: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """For each header total that differs from its lines, the fewest causes that together make both agree.

    ``lines`` are those of all receipt rows and ``current`` each line of a receipt's newest version once. The known
    causes: the receipt was exported repeatedly (``REPEATED``), a barcode stands for several brands and its lines
    count for each (``SHARED_BARCODE``), lines were deleted (``DELETED``), the header counts list prices
    (``LIST_PRICE``) or takes prices for whole lines (``LINE_TOTAL``), or it holds the bonus (``BONUS``). Every set of
    causes is tried. ``CAUSES`` is the smallest that fits, the first by name among equals, and null if none does.
    """
    brands = broadcast_if_small(brand_rows.where("ITEM_BARCODE is not null").groupBy("ITEM_BARCODE").agg(F.count(F.lit(1)).alias("brands")))
    joined = summary.join(_sums(lines, brands, "all"), "RECEIPT_ID").join(_sums(current, brands, "once"), "RECEIPT_ID", "left")
    bonus = F.coalesce("TTL_BONUS_PTS_EARN_QTY", F.lit(0))
    found = []
    for measure, (header, causes) in MEASURES.items():
        head, line = F.col(header).cast("decimal(18,2)"), F.col("all").getField(measure)

        def total(causes_of_set, measure=measure):
            value = F.col("once" if "REPEATED" in causes_of_set else "all").getField(_name(measure, causes_of_set))
            return value + bonus if "BONUS" in causes_of_set else value

        fits = F.coalesce(*[F.when(total(s) == head, "+".join(s)) for s in cause_sets(causes) if s])
        row = F.struct(F.lit(measure).alias("MEASURE"), head.alias("HEADER_VALUE"), line.cast("decimal(34,2)").alias("LINE_VALUE"), fits.alias("CAUSES"))
        found.append(F.when(head != line, row))
    rows = joined.select("RECEIPT_ID", "RECEIPT_STATUS", F.explode(F.array_compact(F.array(*found))).alias("m"))
    return rows.select("RECEIPT_ID", "RECEIPT_STATUS", "m.*")


def cause_counts(causes: DataFrame) -> DataFrame:
    """How often each set of causes explains a measure, the most frequent first."""
    return causes.groupBy("MEASURE", "CAUSES").agg(F.count(F.lit(1)).alias("RECEIPT_CNT")).orderBy(F.desc("RECEIPT_CNT"), "MEASURE", "CAUSES")
