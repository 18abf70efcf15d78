"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Spark's plain trim removes only the ASCII space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    ``btrim`` with an explicit character set runs as a plain code-point scan,
    far cheaper than a regular expression on every row.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def leading_letters(c: Column | str) -> Column:
    """The run of letters a file name starts with: 'MOV2015_x.ods' -> 'MOV'."""
    return F.regexp_extract(_col(c), r"^(\p{L}+)", 1)


def last_path_segment(c: Column | str) -> Column:
    """The file name of a path or URL."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
