"""Field access on raw tab-separated log lines.

A raw line is trimmed of surrounding white space and split on tabs.  Numbers
are accepted only as plain decimal text (optional sign, digits, optional
fraction); anything else, including ``NaN`` or exponents, is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_line(line) -> Column:
    """Array of the tab-separated fields of a line after trimming white space."""
    return F.split(trim_space(line), "\t", -1)


# White space trimmed around a line: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"


def trim_space(line) -> Column:
    """The line without surrounding white space (a plain character trim, no regular expression)."""
    return F.trim(_col(line), F.lit(SPACE_CHARS))


def field(fields, i: int) -> Column:
    """Field ``i`` (0-based) as text; NULL when missing or empty."""
    v = F.get(_col(fields), F.lit(i))
    return F.when(v != F.lit(""), v)


def is_decimal(v) -> Column:
    """True when the text is a plain decimal number."""
    v = _col(v)
    return v.isNotNull() & v.rlike(DECIMAL_RE)


def decimal_field(v) -> Column:
    """Plain decimal text as DOUBLE; NULL when it is not one."""
    v = _col(v)
    return F.when(is_decimal(v), v.try_cast("double"))


def seconds_text_to_ms(v) -> Column:
    """Epoch seconds as decimal text to whole milliseconds, truncated toward zero.

    The text is read as an exact decimal (up to 9 fraction digits; more are
    rounded at the 9th), multiplied by 1000 and truncated by the cast.  A time
    too large for a LONG is NULL.
    """
    v = _col(v)
    seconds = v.try_cast("decimal(38,9)")
    return F.when(is_decimal(v), F.try_multiply(seconds, F.lit(1000)).try_cast("long"))
