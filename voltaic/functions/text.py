"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of names, dates, times and numbers: the
# characters Python's str.strip() removes (ASCII white space and separators,
# NEL, NO-BREAK SPACE and the Unicode space and line separators).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True when the text is null or holds only white space."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)
