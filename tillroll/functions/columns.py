"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import spec

# Money and points must be a plain, optionally signed decimal number; anything else (commas,
# currency signs, words, empty text, exponents) is treated as untypable.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

MONEY_TYPE = "decimal(18,2)"
COUNT_TYPE = "smallint"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c) -> Column:
    """Upper-cases text (casting booleans and numbers to text first); null stays null."""
    return F.upper(col_of(c).cast("string"))


def yes_no(c) -> Column:
    """true -> 'Y', false -> 'N', anything else -> null; accepts booleans or their text."""
    t = F.upper(col_of(c).cast("string"))
    return F.when(t == "TRUE", F.lit("Y")).when(t == "FALSE", F.lit("N"))


def is_plain_decimal(c) -> Column:
    return col_of(c).cast("string").rlike(PLAIN_DECIMAL)


def to_money(c) -> Column:
    """Decimal text to decimal(18,2), rounding half up; untypable or overflowing text gives null."""
    t = col_of(c).cast("string")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY_TYPE))


def to_count(c) -> Column:
    """Integer (or integer text) to smallint; values outside the 16-bit range give null."""
    return col_of(c).try_cast(COUNT_TYPE)


def epoch_millis(c) -> Column:
    """Epoch milliseconds to an exact timestamp."""
    return F.timestamp_millis(col_of(c).cast("long"))


def typed(field: spec.Field, source: Column) -> Column:
    """Applies the typing rule of a field's kind to its raw value."""
    if field.kind == spec.TEXT:
        out = upper_text(source)
    elif field.kind == spec.FLAG:
        out = yes_no(source)
    elif field.kind == spec.MONEY:
        out = to_money(source)
    elif field.kind == spec.COUNT:
        out = to_count(source)
    elif field.kind == spec.INSTANT:
        out = epoch_millis(source)
    else:
        raise ValueError(f"unknown field kind {field.kind!r}")
    return out.alias(field.column)


def untypable(field: spec.Field, source: Column) -> Column:
    """True where a raw money or count value is set but cannot be typed."""
    if field.kind == spec.MONEY:
        return source.isNotNull() & ~source.cast("string").rlike(PLAIN_DECIMAL)
    if field.kind == spec.COUNT:
        return source.isNotNull() & source.try_cast(COUNT_TYPE).isNull()
    return F.lit(False)


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / micros_per_day).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(utc_day(ts), "month")


def is_blank(c) -> Column:
    """Empty after removing leading and trailing space characters (tabs are kept)."""
    return F.trim(col_of(c)) == ""


def line_spend(price="ITEM_FINAL_PRICE", qty="PURCH_QTY") -> Column:
    """Exact spend of a line: final price times quantity; null when either is null."""
    return col_of(price) * col_of(qty)


def trim_spaces(c) -> Column:
    """Removes leading and trailing space characters only."""
    return F.trim(col_of(c))


def letters_and_digits(c) -> Column:
    """The letters and digits of a text, of any script, without what stands between them."""
    return F.regexp_replace(col_of(c), r"[^\p{L}\p{N}]+", "")


def null_safe_differs(a, b) -> Column:
    """True when the values differ or exactly one is null."""
    return ~col_of(a).eqNullSafe(col_of(b))


def ratio(num, den) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
