"""Join helpers.

Dimension tables (brands, brand names) are broadcast only after their size has been checked. Beyond
the bound the join stays a shuffle join, and adaptive query execution splits partitions that a hot
key (one barcode on a large share of lines, one account owning many receipts) makes skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side that may be broadcast. With the narrow projections used here
# (a few short strings per row) this keeps a broadcast well under a hundred megabytes.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is an exact job over the already projected side, stopped after ``max_rows + 1`` rows.
    Use it for reference tables of bounded size; pass ``max_rows=None`` for sides that grow with the
    data (users), which then always take a shuffle join that adaptive execution may still turn into
    a broadcast once the real size is known.
    """
    if max_rows is None:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def semi_join(left: DataFrame, right: DataFrame, on, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left rows that have a match; never duplicates left rows. Null keys never match."""
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = right.select(*keys).distinct()
    return left.join(broadcast_if_small(right_keys, max_rows), keys, "left_semi").select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, on, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left rows without a match (left rows with a null key are kept: they match nothing)."""
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = right.select(*keys).distinct()
    return left.join(broadcast_if_small(right_keys, max_rows), keys, "left_anti").select(*left.columns)
