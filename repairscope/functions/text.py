"""Whitespace and missing-value handling for landed text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of landed text: the Unicode White_Space
# set (tab, line feed, vertical tab, form feed, carriage return, space, next
# line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space) plus the ASCII file, group, record and unit separators that Python's
# str.strip also removes.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Values that stand for a missing address after stripping.
MISSING_ADDRESS_TOKENS = ["", "nan", "None"]

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Anything else ("N/A", "NaN", "abc") is not a number.
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_DOUBLE = 1.7976931348623157e308


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))




def null_if_in(c: Column, tokens: list[str]) -> Column:
    """Null when the value is null or one of ``tokens`` (exact match)."""
    return F.when(~c.isin(*tokens), c)


def decimal_of_stripped(s: Column) -> Column:
    """Already-stripped text read as a finite double, else null.  NaN and
    overflow to infinity fall outside the range test."""
    value = F.when(s.rlike(_DECIMAL_RE), s.try_cast("double"))
    return F.when(value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value)


def parse_decimal(c: Column) -> Column:
    """The stripped text read as a finite double, else null."""
    return decimal_of_stripped(strip_ws(c))


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def with_stripped(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add stripped copies of columns (``{source: target}``) as their own
    projection, so expressions that use a stripped value several times refer
    to one computed column instead of repeating the strip."""
    return df.withColumns({target: strip_ws(F.col(source)) for source, target in columns.items()})
