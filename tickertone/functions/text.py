"""String helpers: white-space trimming and ticker symbol cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming text: the Unicode
# White_Space set plus the ASCII information separators 0x1C-0x1F, which is
# what a Python ``str.strip()`` removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def clean_symbol(col: Column) -> Column:
    """Trim and upper-case a ticker symbol; blank or null symbols become null."""
    cleaned = F.upper(strip_ws(col))
    return F.when(cleaned != "", cleaned)


def clean_symbol_array(col: Column) -> Column:
    """Clean every element of a ticker array, dropping blanks and repeats.

    A null array gives an empty array, so exploding it yields no rows.
    """
    cleaned = F.transform(F.coalesce(col, F.array().cast("array<string>")), clean_symbol)
    return F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull()))


def is_present(col: Column) -> Column:
    """True when text is neither null nor empty; white space alone counts as present."""
    return F.coalesce(col != "", F.lit(False))
