"""Column functions for landed document file names.

Intake files are named ``<stem>_<account>_<series>.pdf``; the stem may hold
spaces and underscores.  A name parses when its extension (from the last
'.') is ``.pdf`` in any letter case, the part before it splits on '_' into
three or more pieces, and the second-to-last piece is one or more ASCII
digits.  The series is kept as text, unvalidated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# <anything>_<ASCII digits>_<no underscore>.pdf, '.pdf' being the last dot.
DOCUMENT_NAME = r"(?s)^(.*)_([0-9]+)_([^_]*)\.(?i:pdf)\z"

# Name ending in '.pdf' in any letter case.
PDF_SUFFIX = r"(?s)\.(?i:pdf)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def account_number(name: Column | str) -> Column:
    n = _c(name)
    return F.when(n.rlike(DOCUMENT_NAME), F.regexp_extract(n, DOCUMENT_NAME, 2))


def series_number(name: Column | str) -> Column:
    n = _c(name)
    return F.when(n.rlike(DOCUMENT_NAME), F.regexp_extract(n, DOCUMENT_NAME, 3))


def is_pdf_name(name: Column | str) -> Column:
    return F.coalesce(_c(name).rlike(PDF_SUFFIX), F.lit(False))


def glob_to_regex(pattern: str, ignore_case: bool = True) -> str:
    """Whole-name Java regex for a glob with '*' and '?' (case-insensitive by default)."""
    out = []
    literal = ""
    for ch in pattern:
        if ch in "*?":
            if literal:
                out.append(_quote(literal))
                literal = ""
            out.append(".*" if ch == "*" else ".")
        else:
            literal += ch
    if literal:
        out.append(_quote(literal))
    return ("(?siu)^" if ignore_case else "(?s)^") + "".join(out) + r"\z"


def _quote(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
