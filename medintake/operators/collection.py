"""Document collection planning: what to fetch per account and what to call it.

Inputs are scraped lists stored as tables: ``encounters`` (the visit list of
each account, with list positions) and ``folder_entries`` (each account's
document tree).  The planner picks the first checked-in encounter (a
progress note to print) and, per document type, the preferred link in the
matching folder, then gives every document a unique file name.

"First per group" is a ``min`` over a struct of the ordering keys, a hash
aggregate with map-side combining, so a hot account with a long list never
lands in one window partition.  Counters for new names are ranks computed by
the chunked helpers of :mod:`medintake.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medintake.functions.labels import document_base, slugify
from medintake.functions.strings import base_name, py_strip
from medintake.operators.ordered import DEFAULT_CHUNK_ROWS, ordered_context, row_number_in_group

CHECKED_IN = "CHK"
PREFERRED_LINK = "patientdocsTreeLink1"
LINK_FAMILY = "patientdocsTreeLink"
PROGRESS_NOTES = "progress_notes"

# Document types to collect for each account: (search_term, folder_text,
# default_base).  The search term enters file names raw, so the leading
# space of ' IS_Radiology' is part of it.
DOCUMENT_TYPES = [
    ("X-Ray Documents", "X-Ray Documents", "xraydocument"),
    ("Referrals", "Referrals", "referrals"),
    ("Lab Documents", "Lab Documents", "lab_documents"),
    ("Path Report", "Path Report", "path_report"),
    (" IS_Radiology", "IS_Radiology", "is_radiology"),
]


def document_types_column() -> Column:
    """The document types as an array of structs, for ``explode`` without a join."""
    return F.array(
        *[
            F.struct(
                F.lit(s).alias("search_term"), F.lit(f).alias("folder_text"), F.lit(b).alias("default_base")
            )
            for s, f, b in DOCUMENT_TYPES
        ]
    )


def is_checked_in(status: Column) -> Column:
    return F.coalesce(py_strip(status) == F.lit(CHECKED_IN), F.lit(False))


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def first_checked_encounter(encounters: DataFrame) -> DataFrame:
    """Per account, the lowest-position encounter whose trimmed status is exactly 'CHK'."""
    checked = encounters.where(is_checked_in(F.col("status")))
    best = F.min(
        F.struct(
            F.col("position").alias("position"),
            *_nulls_last("encounter_type"), *_nulls_last("visit_date"), *_nulls_last("provider"),
            F.col("encounter_type").alias("encounter_type_v"),
            F.col("visit_date").alias("visit_date_v"),
        )
    ).alias("b")
    return checked.groupBy("account").agg(best).select(
        "account",
        F.col("b.position").alias("position"),
        F.col("b.encounter_type_v").alias("encounter_type"),
        F.col("b.visit_date_v").alias("visit_date"),
    )


def normalized_folder(folder: Column) -> Column:
    """Runs of spaces, tabs and line breaks become one space; then trimmed."""
    return F.btrim(F.regexp_replace(folder, r"[ \t\n\r\x0B\f]+", " "), F.lit(" "))


def first_document_per_folder(entries: DataFrame) -> DataFrame:
    """Per account and document type, the chosen link in a matching folder.

    Exact ``patientdocsTreeLink1`` wins (lowest position), else the lowest
    position of the link family; ties go to the smallest folder, then label
    with nulls last.  Entries are paired with types by ``explode`` over the
    fixed type list filtered by folder text, so no join is needed.
    """
    typed = entries.where(F.col("link_id").startswith(LINK_FAMILY)).select(
        "account", "folder", "position", "link_id", "label",
        F.explode(
            F.filter(document_types_column(), lambda t: normalized_folder(F.col("folder")).contains(t["folder_text"]))
        ).alias("t"),
    )
    best = F.min(
        F.struct(
            (F.col("link_id") != F.lit(PREFERRED_LINK)).alias("not_preferred"),
            F.col("position").alias("position"),
            F.col("folder").alias("folder"),
            *_nulls_last("label"),
            F.col("link_id").alias("link_id"),
        )
    ).alias("b")
    return (
        typed.groupBy(
            "account",
            F.col("t.search_term").alias("search_term"),
            F.col("t.folder_text").alias("folder_text"),
            F.col("t.default_base").alias("default_base"),
        )
        .agg(best)
        .select(
            "account", "search_term", "folder_text", "default_base",
            F.col("b.position").alias("position"),
            F.col("b.link_id").alias("link_id"),
            F.col("b.label").alias("label"),
        )
    )


def account_document_requests(worklist: DataFrame) -> DataFrame:
    """Each worklist account paired with the five document types (a generator, not a join)."""
    return worklist.select("account", F.explode(document_types_column()).alias("t")).select(
        "account", "t.search_term", "t.folder_text", "t.default_base"
    )


def slugify_labels(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("label").isNotNull()).select(
        "account", "folder", "position", "label", slugify("label").alias("slug")
    )


def document_names(first_docs: DataFrame, first_checked: DataFrame) -> DataFrame:
    """Name stems: ``<base>_<search_term>_<account>`` and ``progress_notes_<account>``."""
    return _named_documents(first_docs, first_checked).select("account", "search_term", "base", "stem")


def _named_documents(first_docs: DataFrame, first_checked: DataFrame) -> DataFrame:
    """Chosen documents with position, base and stem."""
    typed = first_docs.select(
        "account", "search_term", "position", document_base("label", "default_base").alias("base")
    )
    notes = first_checked.select(
        "account",
        F.lit(None).cast("string").alias("search_term"),
        "position",
        F.lit(PROGRESS_NOTES).alias("base"),
    )
    stem = F.when(
        F.col("search_term").isNull(), F.concat_ws("_", F.col("base"), F.col("account"))
    ).otherwise(F.concat_ws("_", F.col("base"), F.col("search_term"), F.col("account")))
    return typed.unionByName(notes).withColumn("stem", stem)


# <stem>_<n>.pdf with n a decimal number without leading zeros.
NUMBERED_NAME = r"(?s)^(.*)_([1-9][0-9]*)\.pdf\z"


def numbered_names(files: DataFrame) -> DataFrame:
    """``(stem, n)`` for every landed base name of the form ``<stem>_<n>.pdf``."""
    names = files.select(base_name("path").alias("name")).where(F.col("name").rlike(NUMBERED_NAME))
    return names.select(
        F.regexp_extract("name", NUMBERED_NAME, 1).alias("stem"),
        F.regexp_extract("name", NUMBERED_NAME, 2).try_cast("long").alias("n"),
    ).where(F.col("n").isNotNull())


def smallest_free_counter(stems: DataFrame, used: DataFrame) -> DataFrame:
    """Per stem, the smallest positive n with no landed ``<stem>_<n>.pdf``.

    The answer is 1 or the successor of a used counter, so the candidates
    are ``{1} ∪ {u + 1}``; an anti join removes used ones and ``min`` picks
    the first.  All joins are on ``(stem, n)``, so a stem with many used
    counters spreads over many partitions.
    """
    keys = stems.select("stem").distinct()
    used = used.join(keys, "stem", "left_semi").select("stem", "n").distinct()
    candidates = keys.select("stem", F.lit(1).cast("long").alias("n")).unionByName(
        used.select("stem", (F.col("n") + 1).alias("n"))
    )
    free = candidates.join(used, ["stem", "n"], "left_anti")
    return free.groupBy("stem").agg(F.min("n").alias("n"))


def progress_note_requests(encounters: DataFrame) -> DataFrame:
    return encounters.where(is_checked_in(F.col("status"))).select("account", "position").distinct()


def checked_in_visits(encounters: DataFrame) -> DataFrame:
    """Visits of each account to each provider: ``account, provider, visits``.

    Only checked-in encounters count, and a list row that was read twice
    counts once.  Accounts lose surrounding white space; empty ones are left out.
    """
    rows = encounters.where(is_checked_in(F.col("status")) & F.col("provider").isNotNull())
    rows = rows.select(py_strip("account").alias("account"), "provider", "position").where(F.col("account") != "")
    return rows.distinct().groupBy("account", "provider").agg(F.count("position").alias("visits"))


def next_free_sequence(
    encounters: DataFrame, files: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Give each checked-in encounter the next unused progress-note counter of its account.

    Used counters and requests are ranked in one pass, each within its
    account.  The ``j``-th used counter ``u`` has ``u - j`` free numbers below
    it, so from request ``u - j + 1`` on, ``j`` used counters are skipped.
    Both meet at that number, and request ``k`` gets ``k`` plus the used
    counters skipped so far, a running maximum.
    """
    requests = progress_note_requests(encounters)
    prefix = PROGRESS_NOTES + "_"
    used = (
        numbered_names(files)
        .where(F.col("stem").startswith(prefix))
        .select(F.expr(f"substring(stem, {len(prefix) + 1})").alias("account"), F.col("n").cast("long").alias("place"))
        .join(requests.select("account").distinct(), "account", "left_semi")
        .distinct()
    )
    wanted = requests.select("account", F.col("position").cast("long").alias("place"), F.lit(True).alias("wanted"))
    everything = used.withColumn("wanted", F.lit(False)).unionByName(wanted)
    ranked = row_number_in_group(everything, ["account", "wanted"], "place", "rank", chunk_rows)
    met = ranked.groupBy(
        "account", F.when(F.col("wanted"), F.col("rank")).otherwise(F.col("place") - F.col("rank") + 1).alias("k")
    ).agg(
        F.max(F.when(F.col("wanted"), F.col("place"))).cast("int").alias("position"),
        F.max(F.when(~F.col("wanted"), F.col("rank"))).alias("used"),
    )
    filled = ordered_context(met, ["account"], "k", running_max={"skipped": F.col("used")}, chunk_rows=chunk_rows)
    number = (F.col("k") + F.coalesce("skipped", F.lit(0))).cast("int")
    return filled.where(F.col("position").isNotNull()).select(
        "account",
        "position",
        number.alias("n"),
        F.concat(F.lit(prefix), F.col("account"), F.lit("_"), number.cast("string"), F.lit(".pdf")).alias("file_name"),
    )


def document_collection_plan(
    first_docs: DataFrame, first_checked: DataFrame, files: DataFrame
) -> DataFrame:
    """Documents to fetch per account with unique file names ``<stem>_<n>.pdf``."""
    names = _named_documents(first_docs, first_checked)
    free = smallest_free_counter(names.select("stem"), numbered_names(files))
    return names.join(free, "stem", "left").select(
        "account",
        "search_term",
        "position",
        F.concat(F.col("stem"), F.lit("_"), F.coalesce(F.col("n"), F.lit(1)).cast("string"), F.lit(".pdf")).alias(
            "file_name"
        ),
    )


def request_coverage(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per requested (account, document type): landed files that already carry it.

    A landed file covers a request when it names the account and its file
    name carries the type's search term before it (names are built as
    ``<base>_<search_term>_<account>_<n>.pdf``).  An equality join on the
    account, then a substring test; requests without files count zero.
    """
    files = manifest.select(F.col("account_number").alias("account"), "filename")
    matched = (
        requests.select("account", "search_term")
        .join(files, "account")
        .where(F.col("filename").contains(F.concat_ws("_", F.lit(""), "search_term", "account", F.lit(""))))
        .groupBy("account", "search_term")
        .agg(F.count(F.lit(1)).alias("landed_files"))
    )
    return (
        requests.select("account", "search_term")
        .join(matched, ["account", "search_term"], "left")
        .select(
            "account",
            "search_term",
            F.coalesce(F.col("landed_files"), F.lit(0)).cast("long").alias("landed_files"),
        )
        .withColumn("collected", F.col("landed_files") > 0)
    )
