"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, in code point order: tab, line feed,
# vertical tab, form feed, carriage return, the information separators U+001C-U+001F, space,
# next line, no-break space, ogham space mark, the spaces U+2000-U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, including tabs and no-break spaces.

    Spark's ``trim`` removes only the ASCII space, so the set is passed explicitly.
    """
    return F.btrim(c, F.lit(WHITESPACE))
