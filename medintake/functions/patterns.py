"""Text patterns of the claim reports and document names, for Spark's regex engine.

Report cells are classified as ``re.match`` and ``re.search`` would: ``\\w`` is any
letter, digit or underscore of any script, ``\\s`` any character for which
``str.isspace`` is true, ``\\d`` any Unicode decimal digit, ``.`` anything but
a line feed and ``$`` the end or just before one final line feed.  Java's
regex classes differ (ASCII by default, and ``(?U)`` adds combining marks and
drops the information separators), so each pattern below is the report
pattern with the classes spelled out:

* ``\\w`` -> ``[\\p{L}\\p{N}_]`` (exactly ``str.isalnum() or '_'``)
* ``\\s`` -> the class of :data:`medintake.functions.strings.WS_CLASS`
* ``\\d`` -> ``\\p{Nd}``
* flag ``(?d)`` (UNIX_LINES) so that ``.`` and ``$`` only know ``\\n``.

Anchored forms start with ``^`` (``re.match``); search forms do not
(``re.search`` / pandas ``str.extract``).
"""

from __future__ import annotations

from medintake.functions.strings import WS_CLASS

W = r"\p{L}\p{N}_"
S = WS_CLASS
D = r"\p{Nd}"

# The report patterns:
#   patient       ([\w\s-]+), ([\w\s]+) \[(\d{3}-\d{2}-\d{4}\s?|None\s)/(\s?\d+\s?)(.*)
#   claim         (\s?\d+\s?)-(\s?[A-Z]\s?)
#   service line  \d{2}/\d{2}/\d{2}$
#   DOS range     \s?\d{2}/\d{2}/\d{2}\s?-\s?\d{2}/\d{2}/\d{2}\s?$
PATIENT_BODY = (
    rf"([{W}{S}-]+), ([{W}{S}]+) \[({D}{{3}}-{D}{{2}}-{D}{{4}}[{S}]?|None[{S}])"
    rf"/([{S}]?{D}+[{S}]?)(.*)"
)
CLAIM_BODY = rf"([{S}]?{D}+[{S}]?)-([{S}]?[A-Z][{S}]?)"
SERVICE_LINE_BODY = rf"{D}{{2}}/{D}{{2}}/{D}{{2}}$"
DOS_RANGE_BODY = (
    rf"[{S}]?{D}{{2}}/{D}{{2}}/{D}{{2}}[{S}]?-[{S}]?{D}{{2}}/{D}{{2}}/{D}{{2}}[{S}]?$"
)

PATIENT_MATCH = "(?d)^" + PATIENT_BODY
# A leftmost patient match always starts where a run of [\w\s-] characters
# starts (a match inside a run extends to the run's start), so the search
# only tries those positions; this keeps it linear on long note cells.
PATIENT_SEARCH = f"(?d)(?<![{W}{S}-])" + PATIENT_BODY
CLAIM_MATCH = "(?d)^" + CLAIM_BODY
CLAIM_SEARCH = "(?d)" + CLAIM_BODY
SERVICE_LINE_MATCH = "(?d)^" + SERVICE_LINE_BODY
DOS_RANGE_MATCH = "(?d)^" + DOS_RANGE_BODY

# Literal text every match of a pattern contains: a cheap ``contains`` test
# on these skips the regex for most cells (long notes included).
PATIENT_LITERALS = (", ", " [", "/")
CLAIM_LITERALS = ("-",)
SERVICE_LINE_LITERALS = ("/",)
DOS_RANGE_LITERALS = ("/", "-")

# Clean-up rule for stored documents: the first progress note of an account
# is archived; the whole base name must match, case-sensitive.
ARCHIVE_NAME = r"(?d)^progress_notes_.*_1\.pdf\z"
