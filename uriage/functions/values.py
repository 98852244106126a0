"""Column expressions for typing, dates and money.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation. None of them throws: a value that cannot be
converted becomes NULL, and the ``*_failed`` companions tell a validation
aggregate which rows those were.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The texts a CSV reader treats as a missing value: the empty field and the
# usual spellings of NA, NULL, None and NaN.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A decimal number as landing files write it: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A number in any of the usual notations, also with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Accepted date texts: YYYY-MM-DD or YYYY/MM/DD, optionally a space and HH:MM:SS.
DATETIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes NULL, so that every missing value is SQL NULL."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def null_tokens(c: Column | str) -> Column:
    """A text equal to one of ``MISSING_TOKENS`` becomes NULL; other texts pass unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_decimal_text(c: Column | str) -> Column:
    return col_of(c).rlike(DECIMAL_PATTERN)


def parse_datetime(c: Column | str) -> Column:
    """Parse an accepted date text to ``timestamp_ntz``; NULL for NULL or any other text.

    The text must have one of the accepted forms *and* name a real date and
    time (``2024-02-30`` and ``24:00:00`` give NULL). No time zone applies.
    """
    c = col_of(c)
    return F.when(c.rlike(DATETIME_PATTERN), F.translate(c, "/", "-").try_cast("timestamp_ntz"))


def parse_datetime_failed(raw: Column | str, parsed: Column | str) -> Column:
    """True where a non-null text did not parse."""
    return col_of(raw).isNotNull() & col_of(parsed).isNull()


def cast_int_strict(c: Column | str) -> Column:
    """Truncate toward zero to ``bigint`` (2.9 → 2, -1.9 → -1); NULL for NULL, NaN or ±inf."""
    return col_of(c).try_cast("long")


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number, exact halves to the even neighbour, as ``bigint``."""
    return F.rint(col_of(c)).try_cast("long")


def raw_line_amount(unit_price: Column | str, quantity: Column | str, discount_rate: Column | str) -> Column:
    """Unrounded revenue of one line, as a double, in the order (price * qty) * (1 - discount)."""
    price, qty, disc = col_of(unit_price), col_of(quantity), col_of(discount_rate)
    return (price * qty).cast("double") * (F.lit(1.0) - disc)


def line_amount(unit_price: Column | str, quantity: Column | str, discount_rate: Column | str) -> Column:
    """Revenue of one line, rounded half to even per line before any sum."""
    return round_half_even(raw_line_amount(unit_price, quantity, discount_rate))


def calendar_day(ts: Column | str) -> Column:
    """The calendar date of a ``timestamp_ntz`` (times dropped)."""
    return F.to_date(col_of(ts))


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` text of a timestamp or date."""
    return F.date_format(col_of(ts), "yyyy-MM")


def trim_spaces(c: Column | str) -> Column:
    """Strip outer ASCII white space and full-width spaces (U+3000)."""
    return F.regexp_replace(col_of(c), r"^[\s　]+|[\s　]+$", "")
