"""Spellings of one brand.

Brand names and codes come from many hands: with or without spaces and punctuation, with a letter missing or
swapped. Spellings that are nearly equal are put together, so that each brand can get a single name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import connected_groups
from tillroll.sources import cut_lineage

MAX_EDITS = 2
#: One edit is allowed for so many letters of the shorter spelling.
LETTERS_PER_EDIT = 8


def brand_spellings(brand_rows: DataFrame) -> DataFrame:
    """Each different brand name or code with its letters and digits alone, and the brands that have it.

    Names without a letter or digit tell nothing, and neither do codes without a letter: those are barcodes.
    """
    names = brand_rows.select("BRAND_ID", C.trim_spaces("BRAND_NM").alias("SPELLING")).where(F.col("SPELLING").rlike(r"[\p{L}\p{N}]"))
    codes = brand_rows.select("BRAND_ID", C.trim_spaces("BRAND_CD").alias("SPELLING")).where(F.col("SPELLING").rlike(r"\p{L}"))
    counted = names.union(codes).distinct().groupBy("SPELLING").agg(F.count(F.lit(1)).alias("BRAND_CNT"))
    return counted.withColumn("letters", C.letters_and_digits("SPELLING"))


def similar_texts(texts: DataFrame, column: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different texts with few edits between them for their length.

    The edit distance is at most ``max_edits`` and an eighth of the shorter text. Two such texts have a shorter one
    in common, which each gives by leaving out at most as many characters as edits are allowed. The join is on these
    remains, so that only texts that are nearly equal ever meet; their distance is then computed.
    """
    allowed = lambda length: F.least(F.lit(max_edits), F.floor(length / LETTERS_PER_EDIT)).cast("int")
    rest = texts.select(F.col(column).alias("text")).distinct().select("text", F.col("text").alias("rest"), F.lit(1).alias("at"))
    remains = rest.select("text", "rest")
    for number in range(1, max_edits + 1):
        # Characters are left out from left to right, so that no remainder comes up in every order.
        rest = (
            rest.where((allowed(F.length("text")) >= number) & (F.col("at") <= F.length("rest")))
            .select("text", "rest", F.explode(F.sequence("at", F.length("rest"))).alias("at"))
            .select("text", F.concat(F.expr("left(rest, at - 1)"), F.expr("substring(rest, at + 1)")).alias("rest"), "at")
        )
        remains = remains.union(rest.select("text", "rest"))
    keyed = remains.select("text", F.xxhash64("rest").alias("key")).distinct()
    pairs = keyed.withColumnRenamed("text", "a").join(keyed.withColumnRenamed("text", "b"), "key").where("a < b").select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b") <= allowed(F.least(F.length("a"), F.length("b"))))


def brand_name_clusters(brand_rows: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every spelling with the name of its cluster: the spelling that most of the cluster's brands have.

    Spellings that differ only in spaces and punctuation are always together; others by ``similar_texts``, also
    through spellings in between.
    """
    spellings = cut_lineage(brand_spellings(brand_rows))
    groups = connected_groups(similar_texts(spellings, "letters", max_edits), "a", "b")
    placed = spellings.join(groups, F.col("letters") == F.col("member"), "left").withColumn("root", F.coalesce("root", "letters"))
    names = placed.groupBy("root").agg(F.min(F.struct((-F.col("BRAND_CNT")).alias("n"), "SPELLING")).alias("best"))
    return placed.join(names, "root").select("SPELLING", F.col("best.SPELLING").alias("CLUSTER_NM"), "BRAND_CNT")
