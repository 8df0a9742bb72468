"""The model as tables with unique keys whose links all resolve, so that joins neither lose nor multiply rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions import spec
from tillroll.plans import model, repair
from tillroll.sources import write_table

KEYS = {
    "RECEIPTS": ["RECEIPT_ID"], "RECEIPT_LINES": ["RECEIPT_ID", "ITEM_POS"], "BRANDS": ["BRAND_ID"], "USERS": ["USER_ID"],
    "PRODUCTS": ["ITEM_BARCODE"],
}
#: Table, its column, and the table that the column leads to.
LINKS = (
    ("RECEIPTS", "USER_ID", "USERS"), ("RECEIPT_LINES", "RECEIPT_ID", "RECEIPTS"), ("RECEIPT_LINES", "USER_ID", "USERS"),
    ("RECEIPT_LINES", "ITEM_BARCODE", "PRODUCTS"), ("BRANDS", "ITEM_BARCODE", "PRODUCTS"), ("PRODUCTS", "BRAND_ID", "BRANDS"),
)


def _key(name: str) -> Column:
    """A key without the spaces around it, null if nothing is left."""
    return F.nullif(C.trim_spaces(name), F.lit("")).alias(name)


def _clean(rows: DataFrame) -> DataFrame:
    return rows.select(*[_key(c) if c in ("USER_ID", "ITEM_BARCODE") else F.col(c) for c in rows.columns])


def broken_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """The keys that are not unique and the links that lead nowhere: ``RULE`` and ``ROW_CNT``, no rows if all is well."""
    checks = []
    for name, keys in KEYS.items():
        repeated = tables[name].groupBy(*keys).count().where("count > 1")
        checks.append(repeated.agg(F.count(F.lit(1)).alias("ROW_CNT")).select(F.lit(f"{name}: unique {'+'.join(keys)}").alias("RULE"), "ROW_CNT"))
    for name, column, target in LINKS:
        # Each value once: a popular one must not fill a task.
        values = tables[name].select(column).where(F.col(column).isNotNull()).distinct()
        lost = values.join(tables[target].select(column), column, "left_anti")
        checks.append(lost.agg(F.count(F.lit(1)).alias("ROW_CNT")).select(F.lit(f"{name}: {column} in {target}").alias("RULE"), "ROW_CNT"))
    return reduce(DataFrame.unionByName, checks).where("ROW_CNT > 0")


def consistent_model_load(raw, out_dir: str) -> DataFrame:
    """Writes the five tables under ``out_dir``, replacing those of an earlier run, and checks them.

    Users that only receipts name and products that no brand has get a row of their own (``ADDED_COUNT``). Raises an
    error if a key repeats or a link leads nowhere.
    """
    out = out_dir.rstrip("/")
    put = lambda name, rows: write_table(rows, f"{out}/{name.lower()}")
    receipts = put("RECEIPTS", _clean(model.latest_versions(raw.receipts)))
    lines = put("RECEIPT_LINES", _clean(model.current_lines(raw.receipts)))
    rest = [c for c in spec.BRAND_COLUMNS if c != "BRAND_ID"]
    brand_rows = _clean(model.brands(raw.brands)).groupBy("BRAND_ID").agg(F.min(F.struct(*rest)).alias("b")).select("BRAND_ID", "b.*")
    brands = put("BRANDS", brand_rows.where("BRAND_ID is not null"))

    known = repair.users_one_per_id(raw.users.withColumn("_id", _key("_id"))).where("USER_ID is not null")
    # Each line carries its receipt's user, so the receipts name them all.
    named = receipts.select("USER_ID").where("USER_ID is not null").distinct()
    users = put("USERS", known.join(named.withColumn("named", F.lit(True)), "USER_ID", "full").withColumn("ADDED", F.col("RECORD_CNT").isNull()).drop("named"))
    owners = brands.where("ITEM_BARCODE is not null").groupBy("ITEM_BARCODE").agg(F.min("BRAND_ID").alias("BRAND_ID"))
    sold = lines.select("ITEM_BARCODE").where("ITEM_BARCODE is not null").distinct()
    products = put("PRODUCTS", owners.join(sold, "ITEM_BARCODE", "full"))

    tables = {"RECEIPTS": receipts, "RECEIPT_LINES": lines, "BRANDS": brands, "USERS": users, "PRODUCTS": products}
    if broken := [f"{r.RULE} ({r.ROW_CNT})" for r in broken_rules(tables).collect()]:
        raise ValueError("inconsistent model: " + ", ".join(broken))
    added = {"USERS": F.count_if("ADDED"), "PRODUCTS": F.count_if(F.col("BRAND_ID").isNull())}
    counts = [
        rows.agg(F.count(F.lit(1)).alias("ROW_COUNT"), added.get(name, F.count_if(F.lit(False))).alias("ADDED_COUNT"))
        .select(F.lit(name).alias("TABLE_NAME"), "ROW_COUNT", "ADDED_COUNT") for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
