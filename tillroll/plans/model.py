"""The relational model built from the raw exports.

* receipt lines (L): one typed row per item of each receipt row;
* users (U): typed user records without whole-row duplicates;
* brands (B): typed brand records, one per raw record;
* receipt summary (S): distinct typed receipt headers;
* receipt detail (D): lines enriched with their brand through the barcode, with a line key.

Everything is a single pass of built-in expressions over the raw rows; the only shuffles are the
de-duplications, the brand join (a broadcast of the bounded brand table) and the per-receipt line
numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import columns as C
from tillroll.functions import spec
from tillroll.operators import broadcast_if_small, number_within

HEADER_COLUMNS = tuple(f.column for f in spec.RECEIPT_HEADER)
ITEM_COLUMNS = tuple(f.column for f in spec.RECEIPT_ITEM)


def item_array(raw: DataFrame, fields=spec.RECEIPT_ITEM):
    """The raw item list as an array of item structs, parsing JSON array text when needed.

    Only the given item fields are parsed: Spark does not prune the schema of a JSON parse that
    feeds an explode, so narrowing it here saves materialising fields a job never reads.
    """
    items = F.col(spec.ITEM_LIST)
    if isinstance(raw.schema[spec.ITEM_LIST].dataType, T.StringType):
        schema = T.ArrayType(T.StructType([T.StructField(f.raw, T.StringType(), True) for f in fields]), True)
        return F.from_json(items, schema)
    return items


def item_count_of(raw: DataFrame):
    """Number of elements of the raw item list; null for a null (or unparsable) list."""
    if isinstance(raw.schema[spec.ITEM_LIST].dataType, T.StringType):
        return F.json_array_length(F.col(spec.ITEM_LIST))
    return F.when(F.col(spec.ITEM_LIST).isNotNull(), F.size(spec.ITEM_LIST))


def typed_header(raw_prefix: str = "") -> list:
    return [C.typed(f, F.col(f"{raw_prefix}`{f.raw}`")) for f in spec.RECEIPT_HEADER]


def _chosen(fields, columns, always=()) -> tuple:
    return tuple(fields) if columns is None else tuple(f for f in fields if f.column in {*columns, *always})


def receipt_lines(raw: DataFrame, keep_empty: bool = False, item_columns=None, header_columns=None, typed_id: bool = False) -> DataFrame:
    """Flattens raw receipts into one typed row per item line (L).

    Receipts whose item list is null or empty give no rows, unless ``keep_empty``, in which case
    they give one row whose item columns and ``ITEM_POS`` are null. Repeated receipt rows give
    repeated lines. ``item_columns`` and ``header_columns`` optionally limit the columns produced
    (and parsed) to those a job needs; ``RECEIPT_ID`` and ``ITEM_POS`` are always present. With
    ``typed_id`` the raw ``_id`` is upper-cased already and taken as it is: lines of receipts that were
    dealt to tasks by it then count as dealt by ``RECEIPT_ID``.
    """
    fields = _chosen(spec.RECEIPT_ITEM, item_columns)
    header = _chosen(spec.RECEIPT_HEADER, header_columns, ["RECEIPT_ID"])
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = raw.select(
        *[F.col(f"`{f.raw}`") for f in header],
        explode(item_array(raw, fields)).alias("__pos", "__item"),
    )
    return exploded.select(
        *[F.col("_id").alias(f.column) if typed_id and f.raw == "_id" else C.typed(f, F.col(f"`{f.raw}`")) for f in header],
        *[C.typed(f, F.col("__item").getField(f.raw)) for f in fields],
        (F.col("__pos") + 1).cast("int").alias(spec.ITEM_POS),
    )


def current_lines(raw: DataFrame, item_columns=None, header_columns=None, keep_empty: bool = False) -> DataFrame:
    """Typed lines of each receipt's most recently modified version, every line once.

    The version is picked among raw rows, before their items are exploded. Only the wanted fields
    of a row go into the pick, so the item text itself is never shuffled. ``keep_empty`` is that of
    ``receipt_lines``.
    """
    header = [f.raw for f in _chosen(spec.RECEIPT_HEADER, header_columns, ["RECEIPT_ID"]) if f.raw != "_id"]
    items = item_array(raw, _chosen(spec.RECEIPT_ITEM, item_columns)).alias(spec.ITEM_LIST)
    narrow = raw.select(C.upper_text("_id").alias("_id"), "modifyDate", F.struct(*[F.col(f"`{c}`") for c in header], items).alias("__row"))
    newest = narrow.groupBy("_id").agg(F.max_by("__row", "modifyDate").alias("__row"))
    return receipt_lines(newest.select("_id", "__row.*"), keep_empty, item_columns, header_columns, typed_id=True)


def typed_users(raw: DataFrame) -> DataFrame:
    """Typed user records, one per raw row (before de-duplication)."""
    return raw.select(*[C.typed(f, F.col(f"`{f.raw}`")) for f in spec.USER])


def users(raw: DataFrame) -> DataFrame:
    """Typed users without whole-row duplicates (U); records of one id that differ stay apart."""
    return typed_users(raw).distinct()


def brands(raw: DataFrame) -> DataFrame:
    """Typed brand records, one per raw record (B)."""
    return raw.select(*[C.typed(f, F.col(f"`{f.raw}`")) for f in spec.BRAND])


def receipt_headers(raw: DataFrame) -> DataFrame:
    """Typed header columns of every raw receipt row, in summary order, plus the item count."""
    return raw.select(*typed_header(), item_count_of(raw).alias("ITEM_CNT")).select(
        *spec.SUMMARY_COLUMNS, "ITEM_CNT"
    )


def receipt_summary(raw: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Distinct typed receipt headers (S).

    Reads the header fields directly, without exploding the items: only the length of the item
    list is needed to drop receipts without items (unless ``keep_empty``).
    """
    headers = receipt_headers(raw)
    if not keep_empty:
        headers = headers.where(F.col("ITEM_CNT") > 0)
    return headers.select(*spec.SUMMARY_COLUMNS).distinct()


def brand_lookup(
    brand_rows: DataFrame, exclude: tuple[str, str] | None = None, exclude_mode: str = "either"
) -> DataFrame:
    """The columns of B needed to enrich lines, keyed by a non-null barcode.

    With ``exclude = (barcode, name)`` and ``exclude_mode="either"`` a brand row joins only when
    both its barcode differs from the barcode and its name differs from the name (so a null name
    never joins); with ``exclude_mode="pair"`` only the brand record with exactly that barcode and
    name is left out.
    """
    b = brand_rows.select("ITEM_BARCODE", "BRAND_ID", "BRAND_NM", "CATEGORY_NM").where(
        F.col("ITEM_BARCODE").isNotNull()
    )
    if exclude is not None:
        barcode, name = exclude
        if exclude_mode == "either":
            b = b.where((F.col("ITEM_BARCODE") != F.lit(barcode)) & (F.col("BRAND_NM") != F.lit(name)))
        elif exclude_mode == "pair":
            b = b.where(~(F.col("ITEM_BARCODE").eqNullSafe(F.lit(barcode)) & F.col("BRAND_NM").eqNullSafe(F.lit(name))))
        else:
            raise ValueError("exclude_mode must be 'either' or 'pair'")
    return b


def enrich_lines(
    lines: DataFrame, brand_rows: DataFrame, exclude: tuple[str, str] | None = None, exclude_mode: str = "either"
) -> DataFrame:
    """L left-joined to B on the barcode: one row per matching brand row, or one with null brand.

    The brand side is a bounded reference table and is broadcast after a size check, so the lines
    are never shuffled for this join and a hot barcode costs nothing extra.
    """
    lookup = broadcast_if_small(brand_lookup(brand_rows, exclude, exclude_mode))
    return lines.join(lookup, "ITEM_BARCODE", "left")


def receipt_detail(
    lines: DataFrame, brand_rows: DataFrame, exclude: tuple[str, str] | None = None, exclude_mode: str = "either"
) -> DataFrame:
    """Receipt detail (D): enriched lines with the key ``RECEIPT_DTL_ID``.

    The key is the receipt id followed by the row number within the receipt, ordered by barcode
    (nulls first), item position and brand id.
    """
    return add_line_key(enrich_lines(lines, brand_rows, exclude, exclude_mode))


def add_line_key(enriched: DataFrame) -> DataFrame:
    keep = [c for c in spec.DETAIL_COLUMNS if c != "RECEIPT_DTL_ID"]
    rows = enriched.select(*keep, spec.ITEM_POS, "BRAND_ID")
    numbered = number_within(
        rows,
        key="RECEIPT_ID",
        order_by=[
            F.col("ITEM_BARCODE").asc_nulls_first(),
            F.col(spec.ITEM_POS).asc_nulls_first(),
            F.col("BRAND_ID").asc_nulls_first(),
        ],
        out="__line_no",
    )
    return numbered.select(
        F.concat(F.col("RECEIPT_ID"), F.col("__line_no").cast("string")).alias("RECEIPT_DTL_ID"), *keep
    )


def latest_versions(raw: DataFrame, columns=None, item_count: bool = True) -> DataFrame:
    """One current header row per receipt: the version with the greatest modify time.

    A single aggregation: ``max_by`` is computed partially on every task before the shuffle, so a
    receipt exported many times, or arriving late, costs one row per task. Versions with equal
    modify times are copies of one another, so which copy wins does not matter.

    ``columns`` limits the header columns carried (``RECEIPT_ID`` is always kept) and
    ``item_count=False`` drops ``ITEM_CNT``. Fields inside the aggregated struct cannot be pruned
    by the optimizer, so naming them here keeps the scan from reading the item-list text when a job
    does not need it.
    """
    wanted = spec.SUMMARY_COLUMNS if columns is None else [c for c in spec.SUMMARY_COLUMNS if c in set(columns)]
    payload = [c for c in wanted if c != "RECEIPT_ID"]
    by_name = {f.column: f for f in spec.RECEIPT_HEADER}
    needed = {"RECEIPT_ID", "MODIFY_UTC_TMS", *payload}
    typed = [C.typed(by_name[c], F.col(f"`{by_name[c].raw}`")) for c in spec.SUMMARY_COLUMNS if c in needed]
    if item_count:
        typed.append(item_count_of(raw).cast("int").alias("ITEM_CNT"))
        payload = [*payload, "ITEM_CNT"]
    headers = raw.select(*typed)
    best = headers.groupBy("RECEIPT_ID").agg(
        F.max_by(F.struct(*payload), F.col("MODIFY_UTC_TMS")).alias("__v")
    )
    return best.select("RECEIPT_ID", *[F.col("__v").getField(c).alias(c) for c in payload])
