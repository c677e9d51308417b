"""String column helpers that treat white space as ``str.isspace`` does.

Account numbers, statuses and labels arrive from spreadsheets and scraped
pages, padded with tabs, no-break spaces and other Unicode spaces.  Spark's
``trim`` removes only the ASCII space, so these helpers trim the full set of
characters for which ``str.isspace`` is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points for which str.isspace() is true (Unicode 15.1):
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators 0x1C-0x1F, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
    0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
    0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# The same set as the body of a Java regex character class.
WS_CLASS = r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


def py_strip(col: Column | str) -> Column:
    """Remove leading and trailing white space as ``str.strip`` does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def base_name(path: Column | str) -> Column:
    """Text after the last '/', the whole value when there is none."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def folder_of(path: Column | str) -> Column:
    """Path up to, not including, the last '/'; '' when there is no '/'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"(?s)^(.*)/[^/]*\z", 1)
