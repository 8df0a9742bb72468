"""Groups of values that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import cut_lineage


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest value of its group for every value in ``links``: columns ``member`` and ``root``.

    Every round gives a value the smallest root among its neighbours and then the root of that root, so that the
    number of rounds grows with the logarithm of the longest chain. Roots only ever get smaller; the first round
    that changes none is the last.
    """
    both = cut_lineage(links.select(F.col(a).alias("x"), F.col(b).alias("y")).union(links.select(b, a)).distinct())
    roots = cut_lineage(both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("root")).select(F.col("x").alias("member"), "root"))
    while True:
        near = both.join(roots.withColumnRenamed("member", "y"), "y").groupBy(F.col("x").alias("member")).agg(F.min("root").alias("near"))
        # A root that finds a smaller one takes along all that point to it.
        offers = roots.join(near, "member").select("member", "root", F.least("near", "root").alias("new"))
        moved = offers.groupBy("root").agg(F.min("new").alias("least"))
        taken = offers.join(moved, "root").select("member", F.col("root").alias("old"), F.least("new", "least").alias("root"))
        after = cut_lineage(taken)
        roots = after.select("member", "root")
        if after.where("old <> root").isEmpty():
            return roots
