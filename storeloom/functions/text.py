"""Text normalisation used by the feed rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space
# mark, the en quad to hair space range U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic
# space. Plain ``trim`` removes only the ASCII space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.trim(c, F.lit(UNICODE_WHITE_SPACE))


def normalize_lower(c: Column) -> Column:
    """Trim Unicode white space and lower-case (emails, statuses, methods)."""
    return F.lower(strip_space(c))


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after trimming; never NULL itself."""
    return c.isNull() | (strip_space(c) == F.lit(""))


def blank_to_null(c: Column) -> Column:
    """NULL where the text is blank, else the text unchanged."""
    return F.when(~is_blank(c), c)


def shown(c: Column) -> Column:
    """A value as it is embedded in a rejection reason: the raw text, ``nan`` when missing."""
    return F.coalesce(c, F.lit("nan"))


def quoted_reason(prefix: str, value: Column, suffix: str = "'") -> Column:
    """``prefix + value + suffix`` with ``nan`` standing for a missing value."""
    return F.concat(F.lit(prefix), shown(value), F.lit(suffix))
