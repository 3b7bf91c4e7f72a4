"""Column expressions used by every layer.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T' or blank, hh:mm:ss, optional fraction,
# optional 'Z' or numeric offset. Spark's own cast is looser (it takes a bare
# year or a bare date), so values must match this shape first.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# Batch file names as the extractor writes them.
BATCH_NAME = r"^coins_markets_(\d{8})T(\d{6})Z\.parquet"


# A number in plain or exponent notation. Spark's cast also takes type suffixes,
# hexadecimal floats and the names of infinities.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A NaN double becomes NULL; Parquet files written by pandas may hold NaN."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def finite(c: str | Column) -> Column:
    """The double itself, or NULL when it is infinite or NaN."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def lenient_double(c: str | Column) -> Column:
    """Text or number to double; anything but a plain finite number becomes NULL."""
    text = col(c).cast("string")
    return finite(F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")))


def lenient_long(c: str | Column) -> Column:
    """Text or number to long, rounding half to even ('2.5' -> 2, '3.5' -> 4).

    Goes through a decimal so integers above 2**53 stay exact; values out of
    the long range become NULL.
    """
    return F.bround(col(c).cast("string").try_cast("decimal(38,18)"), 0).try_cast("long")


def safe_timestamp(c: str | Column) -> Column:
    """ISO-8601 date-time text to a UTC timestamp, else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))


def safe_date(c: str | Column) -> Column:
    """'YYYY-MM-DD' text naming a real calendar day to a date, else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def iso_utc(ts: str | Column) -> Column:
    """Timestamp to 'yyyy-MM-ddTHH:mm:ss.ffffffZ' (session time zone is UTC)."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_day(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM-dd")


def batch_file_name(ts: str | Column) -> Column:
    """'coins_markets_<yyyyMMddTHHmmssZ>.parquet' for a run clock."""
    return F.concat(
        F.lit("coins_markets_"), F.date_format(col(ts), "yyyyMMdd'T'HHmmss'Z'"), F.lit(".parquet")
    )


def is_valid_row(coin_id: str | Column = "coin_id", price: str | Column = "current_price") -> Column:
    """Silver validity: an id (the empty string counts) and a price above 0;
    a NaN price is no price.

    Written as plain conjuncts so ``coin_id IS NOT NULL`` and
    ``current_price > 0`` reach the Parquet scan as pushed filters. Use
    :func:`validity_flag` where a non-NULL boolean is needed.
    """
    p = col(price)
    return col(coin_id).isNotNull() & (p > 0) & ~F.isnan(p)


def validity_flag(coin_id: str | Column = "coin_id", price: str | Column = "current_price") -> Column:
    """:func:`is_valid_row` as a true/false column (never NULL)."""
    return F.coalesce(is_valid_row(coin_id, price), F.lit(False))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Floating division that is NULL on a NULL or zero divisor and never
    infinite or NaN."""
    return finite(F.try_divide(col(a).cast("double"), F.nullif(col(b).cast("double"), F.lit(0.0))))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in hours, as a double."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def not_null_guard(c: str | Column, message: str) -> Column:
    """The value itself, or a job failure when it is NULL.

    Used on columns that are written, so the optimizer cannot prune it.
    """
    c = col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)
