"""Brand hierarchy: roots of the parent list and spend rolled up to brand families and roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import broadcast_if_small
from tillroll.plans.business import SPEND, known_brand_rows
from tillroll.sources.sinks import cut_lineage


def normalised_links(brand_parents: DataFrame) -> DataFrame:
    """One parent per name: names upper-cased and trimmed, duplicates collapsed, the smallest
    parent kept when a name has several."""
    return (
        brand_parents.select(
            F.upper(C.trim_spaces("brand_name")).alias("NAME"),
            F.upper(C.trim_spaces("parent_name")).alias("PARENT"),
        )
        .where(F.col("NAME").isNotNull() & F.col("PARENT").isNotNull())
        .groupBy("NAME")
        .agg(F.min("PARENT").alias("PARENT"))
    )


def brand_hierarchy_roots(brand_parents: DataFrame) -> DataFrame:
    """Resolves every name of the parent list to its top-level ancestor.

    Pointer doubling: each round joins every unresolved name's current ancestor to that ancestor's
    own current ancestor, so a chain of length n resolves in about log2(n) rounds, each a join of
    the link table with itself. A name whose ancestor has no parent is resolved: ``ROOT_NM`` is that
    ancestor and ``DEPTH`` the number of links followed. After round r every unresolved name has
    followed exactly 2^r links; once that exceeds the number of names, the path must repeat a name,
    so the remaining names lead into a cycle and get null root and depth. Each round's result is
    checkpointed to keep the plan from growing with the rounds.
    """
    links = normalised_links(brand_parents)
    state = cut_lineage(links.select(
        "NAME", F.col("PARENT").alias("ANC"), F.lit(1).alias("DEPTH"), F.lit(False).alias("DONE")
    ))
    names = state.count()
    # A first pass marks names whose parent has no parent of its own.
    has_parent = links.select(F.col("NAME").alias("ANC")).withColumn("__p", F.lit(True))
    state = cut_lineage(
        state.join(has_parent, "ANC", "left")
        .select("NAME", "ANC", "DEPTH", F.col("__p").isNull().alias("DONE"))
    )
    followed = 1
    while followed <= names:
        pending = state.where(~F.col("DONE")).count()
        if pending == 0:
            break
        hop = state.select(
            F.col("NAME").alias("ANC"),
            F.col("ANC").alias("__anc"),
            F.col("DEPTH").alias("__depth"),
            F.col("DONE").alias("__done"),
        )
        stepped = state.join(hop, "ANC", "left").select(
            "NAME",
            F.when(F.col("DONE"), F.col("ANC")).otherwise(F.col("__anc")).alias("ANC"),
            F.when(F.col("DONE"), F.col("DEPTH")).otherwise(F.col("DEPTH") + F.col("__depth")).alias("DEPTH"),
            F.when(F.col("DONE"), F.lit(True)).otherwise(F.col("__done")).alias("DONE"),
        )
        state = cut_lineage(stepped)
        followed *= 2
    return state.select(
        "NAME",
        F.when(F.col("DONE"), F.col("ANC")).alias("ROOT_NM"),
        F.when(F.col("DONE"), F.col("DEPTH")).cast("int").alias("DEPTH"),
    )


def brand_family_rollup(detail: DataFrame, brand_parents: DataFrame) -> DataFrame:
    """Spend per brand, per brand family and in total.

    A brand's family is its parent in the parent list (names compared upper-cased and trimmed),
    otherwise the first word of its name. The detail is first reduced to one row per brand, so the
    family lookup and the rollup run over the brand list, not over the lines.
    """
    per_brand = known_brand_rows(detail).groupBy("BRAND_NM").agg(F.sum("__spend").alias("__s"))
    parents = normalised_links(brand_parents).select(F.col("NAME").alias("__key"), F.col("PARENT").alias("__parent"))
    keyed = per_brand.withColumn("__key", F.upper(C.trim_spaces("BRAND_NM")))
    families = keyed.join(broadcast_if_small(parents), "__key", "left").select(
        F.coalesce(F.col("__parent"), F.split(C.trim_spaces("BRAND_NM"), " ").getItem(0)).alias("FAMILY_NM"),
        "BRAND_NM",
        "__s",
    )
    # A row without a brand gives the total row when no line has a known brand.
    nothing = detail.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in families.schema])
    rolled = families.union(nothing).rollup("FAMILY_NM", "BRAND_NM").agg(
        F.sum("__s").cast(SPEND).alias("TTL_SPEND"), F.grouping_id().alias("__g")
    )
    level = F.when(F.col("__g") == 0, F.lit("BRAND")).when(F.col("__g") == 1, F.lit("FAMILY")).otherwise(F.lit("ALL"))
    return rolled.where((F.col("__g") == 3) | F.col("FAMILY_NM").isNotNull()).select(
        level.alias("LEVEL"), "FAMILY_NM", "BRAND_NM", "TTL_SPEND"
    )


def brand_root_spend(detail: DataFrame, brand_parents: DataFrame) -> DataFrame:
    """Spend and brands per top-level ancestor of the brand hierarchy.

    Each known brand (name upper-cased and trimmed) rolls up to the root its parent chain reaches;
    a brand without a parent row is its own root, and brands whose chain runs into a cycle form the
    null group. The detail is reduced to one row per brand before it meets the hierarchy.
    """
    per_brand = known_brand_rows(detail).groupBy("BRAND_NM").agg(F.sum("__spend").alias("__s"))
    roots = brand_hierarchy_roots(brand_parents).select(
        F.col("NAME").alias("__key"), F.col("ROOT_NM").alias("__root"), F.lit(True).alias("__linked")
    )
    keyed = per_brand.withColumn("__key", F.upper(C.trim_spaces("BRAND_NM")))
    joined = keyed.join(broadcast_if_small(roots), "__key", "left")
    root = F.when(F.col("__linked"), F.col("__root")).otherwise(F.col("__key"))
    return (
        joined.select(root.alias("ROOT_NM"), "BRAND_NM", "__s")
        .groupBy("ROOT_NM")
        .agg(F.count_distinct("BRAND_NM").alias("BRAND_CNT"), F.sum("__s").cast(SPEND).alias("TTL_SPEND"))
    )
