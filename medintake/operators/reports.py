"""Claim-report operators: classify grid rows, parse cells, flatten claims.

A report grid is ``(source_file, rownumber, c0..c14)``; the meaning of a
cell depends on the kind of its row and on the rows above it:

* a *claim* row has a claim id in c12 and the patient header in c0;
* a *date-of-service range* row has the range in c9, provider c4, location c0;
* a *service line* has its date in c0, CPT c1, modifiers c2, code c14;
* the payer name sits in c0 one or two rows above a claim.

A claim owns the rows from its own row to the next claim row.  Ownership,
the payer look-back and the provider fallback are computed in one chunked
window pass (:func:`medintake.operators.ordered.ordered_context`), so a very
large report file is spread over many tasks.  Per-claim facts (first range,
line count) are hash aggregates on ``(source_file, claim)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medintake.functions import patterns as pat
from medintake.functions.strings import py_strip
from medintake.operators.ordered import DEFAULT_CHUNK_ROWS, ordered_context, rank_in_group

KEY = ["source_file", "rownumber"]
GRID_COLUMNS = ["source_file", "rownumber"] + [f"c{i}" for i in range(15)]
PATIENT_PARTS = ["FirstName", "LastName", "SSN", "PatientID", "otherdetails"]

FLAT_COLUMNS = [
    "source_file", "rownumber", "insurancedetails", "patientdetails", "PatientDOB",
    "PolicyNumber", "ClaimAge", "ispatientPatternMatch", "claimdetails", "FirstName",
    "LastName", "SSN", "PatientID", "otherdetails", "cpt", "Mods", "dos", "reportingcode",
    "cptrownumber", "dosrangerownumber", "DOSRange", "RenderingProvider", "location",
]


_LITERALS = {
    pat.PATIENT_MATCH: pat.PATIENT_LITERALS,
    pat.PATIENT_SEARCH: pat.PATIENT_LITERALS,
    pat.CLAIM_MATCH: pat.CLAIM_LITERALS,
    pat.CLAIM_SEARCH: pat.CLAIM_LITERALS,
    pat.SERVICE_LINE_MATCH: pat.SERVICE_LINE_LITERALS,
    pat.DOS_RANGE_MATCH: pat.DOS_RANGE_LITERALS,
}


def matches(col: str, pattern: str) -> Column:
    """True when the cell matches, false when it does not or is null.

    The regex only runs on cells holding the literal text every match
    contains; the ``contains`` tests are cheap and skip most long cells.
    """
    c = F.col(col)
    cond = c.rlike(pattern)
    for lit in reversed(_LITERALS.get(pattern, ())):
        cond = F.when(c.contains(lit), cond).otherwise(F.lit(False))
    return F.coalesce(cond, F.lit(False))


def classify_flags(cells: DataFrame) -> DataFrame:
    """Add the four independent row-kind flags (anchored matches)."""
    return cells.withColumns(
        {
            "is_claim": matches("c12", pat.CLAIM_MATCH),
            "is_patient": matches("c0", pat.PATIENT_MATCH),
            "is_service_line": matches("c0", pat.SERVICE_LINE_MATCH),
            "is_dos_range": matches("c9", pat.DOS_RANGE_MATCH),
        }
    )


def classify_report_rows(cells: DataFrame) -> DataFrame:
    return classify_flags(cells.select("source_file", "rownumber", "c0", "c9", "c12")).select(
        *KEY, "is_claim", "is_patient", "is_service_line", "is_dos_range"
    )


def patient_parts(cell: str = "c0", matched: Column | None = None) -> list[Column]:
    """Capture groups 1..5 of the anchored patient pattern, null unless matched."""
    ok = matched if matched is not None else matches(cell, pat.PATIENT_MATCH)
    return [
        F.when(ok, F.regexp_extract(F.col(cell), pat.PATIENT_MATCH, i + 1)).alias(name)
        for i, name in enumerate(PATIENT_PARTS)
    ]


def parse_patient_header(cells: DataFrame) -> DataFrame:
    rows = cells.select(*KEY, "c0").where(F.col("c0").isNotNull())
    rows = rows.withColumn("matched", matches("c0", pat.PATIENT_MATCH))
    return rows.select(*KEY, "matched", *patient_parts("c0", F.col("matched")))


def parse_claim_id(cells: DataFrame) -> DataFrame:
    """Leftmost (unanchored) claim-id match in c12: number and suffix as captured."""
    rows = cells.select(*KEY, "c12").where(F.col("c12").isNotNull())
    found = F.col("c12").rlike(pat.CLAIM_SEARCH)
    return rows.select(
        *KEY,
        F.col("c12").alias("claimdetails"),
        F.when(found, F.regexp_extract("c12", pat.CLAIM_SEARCH, 1)).alias("claim_number"),
        F.when(found, F.regexp_extract("c12", pat.CLAIM_SEARCH, 2)).alias("claim_suffix"),
    )


def extraction_audit(cells: DataFrame) -> DataFrame:
    """Per file: rows whose c0 contains a patient header, rows whose c12 contains a claim id."""
    return (
        cells.select("source_file", "c0", "c12")
        .groupBy("source_file")
        .agg(
            F.count_if(matches("c0", pat.PATIENT_SEARCH)).alias("patient_rows"),
            F.count_if(matches("c12", pat.CLAIM_SEARCH)).alias("claim_rows"),
        )
        .withColumn("counts_match", F.col("patient_rows") == F.col("claim_rows"))
    )


def audit_mismatch_rows(cells: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rows holding exactly one of the two searched patterns, numbered from 1 per file."""
    flagged = cells.select(
        *KEY,
        matches("c0", pat.PATIENT_SEARCH).alias("_p"),
        matches("c12", pat.CLAIM_SEARCH).alias("_c"),
    )
    numbered = rank_in_group(flagged, ["source_file"], "rownumber", "audit_row", chunk_rows)
    return numbered.where(F.col("_p") != F.col("_c")).select(
        "source_file",
        "audit_row",
        F.when(F.col("_c"), F.lit("missing_patient")).otherwise(F.lit("missing_claim")).alias("side"),
    )


def report_context(cells: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every grid row with its flags, neighbour cells and owning claim.

    Adds ``c0_prev1``, ``c0_prev2``, ``c4_prev1`` (cells one and two rows
    above, blank rows included), ``owner`` (the owning claim's rownumber,
    null above a file's first claim) and ``next_claim`` (the next claim row
    strictly below), plus the four row-kind flags.
    """
    rows = cells.select("source_file", "rownumber", "c0", "c1", "c2", "c4", "c6", "c9", "c12", "c14").withColumn(
        "is_claim", matches("c12", pat.CLAIM_MATCH)
    )
    claim_rn = F.when(F.col("is_claim"), F.col("rownumber"))
    ctx = ordered_context(
        rows,
        ["source_file"],
        "rownumber",
        lag_cols=["c0", "c4"],
        depth=2,
        running_max={"owner": claim_rn},
        next_min={"next_claim": claim_rn},
        chunk_rows=chunk_rows,
    ).drop("c4_prev2")
    # The other row kinds are classified after the shuffle, in parallel.
    return ctx.withColumns(
        {
            "is_patient": matches("c0", pat.PATIENT_MATCH),
            "is_service_line": matches("c0", pat.SERVICE_LINE_MATCH),
            "is_dos_range": matches("c9", pat.DOS_RANGE_MATCH),
        }
    )


def payer(prev1: Column, prev2: Column) -> Column:
    """c0 one row above unless null or '', else c0 two rows above as it is."""
    return F.when(prev1.isNotNull() & (prev1 != F.lit("")), prev1).otherwise(prev2)


def payer_lookback(ctx: DataFrame) -> DataFrame:
    return ctx.where("is_claim").select(
        *KEY, payer(F.col("c0_prev1"), F.col("c0_prev2")).alias("insurancedetails")
    )


def range_values(ctx: DataFrame) -> DataFrame:
    """DOS-range rows with provider and location borrowed from the row above when null."""
    return ctx.where("is_dos_range").select(
        *KEY,
        "owner",
        F.col("c9").alias("DOSRange"),
        F.coalesce(F.col("c4"), F.col("c4_prev1")).alias("RenderingProvider"),
        F.coalesce(F.col("c0"), F.col("c0_prev1")).alias("location"),
    )


def provider_location_fallback(ctx: DataFrame) -> DataFrame:
    return range_values(ctx).drop("owner")


def claim_segments(ctx: DataFrame) -> DataFrame:
    return ctx.where(F.col("owner").isNotNull()).select(
        *KEY,
        F.col("owner").alias("claim_rownumber"),
        F.col("next_claim").alias("next_claim_rownumber"),
    )


def _owned_lines(ctx: DataFrame) -> DataFrame:
    return ctx.where(F.col("is_service_line") & F.col("owner").isNotNull())


def claim_line_range_join(ctx: DataFrame) -> DataFrame:
    """Each claim with each service line it owns; a claim owning none gives one null row."""
    lines = _owned_lines(ctx).select(
        "source_file", F.col("owner").alias("claim_rownumber"), F.col("rownumber").alias("cptrownumber")
    )
    lonely = (
        claim_summaries(ctx)
        .where(F.col("lines") == 0)
        .select("source_file", "claim_rownumber", F.lit(None).cast("long").alias("cptrownumber"))
    )
    return lines.unionByName(lonely)


def first_ranges(ctx: DataFrame) -> DataFrame:
    """Per claim, its lowest-numbered owned range row (later ranges are ignored)."""
    first = F.min(F.struct("rownumber", "DOSRange", "RenderingProvider", "location")).alias("r")
    return (
        range_values(ctx)
        .where(F.col("owner").isNotNull())
        .groupBy("source_file", F.col("owner").alias("claim_rownumber"))
        .agg(first)
        .select(
            "source_file",
            "claim_rownumber",
            F.col("r.rownumber").alias("dosrangerownumber"),
            F.col("r.DOSRange").alias("DOSRange"),
            F.col("r.RenderingProvider").alias("RenderingProvider"),
            F.col("r.location").alias("location"),
        )
    )


def claim_first_dos_range(ctx: DataFrame) -> DataFrame:
    return first_ranges(ctx)


CLAIM_FIELDS = [
    "insurancedetails", "patientdetails", "PatientDOB", "PolicyNumber", "ClaimAge",
    "ispatientPatternMatch", "claimdetails", *PATIENT_PARTS,
]
LINE_FIELDS = ["cpt", "Mods", "dos", "reportingcode", "cptrownumber"]
RANGE_FIELDS = ["dosrangerownumber", "DOSRange", "RenderingProvider", "location"]


def _claim_struct() -> Column:
    """The claim-level output columns of a claim row, as one struct."""
    return F.struct(
        payer(F.col("c0_prev1"), F.col("c0_prev2")).alias("insurancedetails"),
        F.col("c0").alias("patientdetails"),
        F.col("c4").alias("PatientDOB"),
        F.col("c6").alias("PolicyNumber"),
        F.col("c14").alias("ClaimAge"),
        F.col("is_patient").alias("ispatientPatternMatch"),
        F.col("c12").alias("claimdetails"),
        *patient_parts("c0", F.col("is_patient")),
    )


def claim_summaries(ctx: DataFrame) -> DataFrame:
    """One row per claim: its columns, its first owned range and its owned line count.

    A single hash aggregate on ``(source_file, claim)`` over the claim's own
    rows; the claim row is the only claim in its group, and the first range
    is the minimum over ``(rownumber, ...)`` structs.
    """
    owned = ctx.where(
        F.col("owner").isNotNull() & (F.col("is_claim") | F.col("is_service_line") | F.col("is_dos_range"))
    )
    first_range = F.struct(
        F.col("rownumber").alias("dosrangerownumber"),
        F.col("c9").alias("DOSRange"),
        F.coalesce(F.col("c4"), F.col("c4_prev1")).alias("RenderingProvider"),
        F.coalesce(F.col("c0"), F.col("c0_prev1")).alias("location"),
    )
    return owned.groupBy("source_file", F.col("owner").alias("claim_rownumber")).agg(
        F.max(F.when(F.col("is_claim"), _claim_struct())).alias("claim"),
        F.min(F.when(F.col("is_dos_range"), first_range)).alias("range"),
        F.count_if(F.col("is_service_line")).alias("lines"),
    )


def flatten_claim_report(ctx: DataFrame) -> DataFrame:
    """One row per claim and owned service line (one row for a claim with none).

    Each claim is summarised once (its columns, first range and line count)
    by a hash aggregate; line rows join their claim's summary on
    ``(source_file, claim)``, the only join, which AQE splits if one claim
    owns a very large number of lines.  Claims without lines come straight
    from the summaries.
    """
    key = ["source_file", "claim_rownumber"]
    summaries = claim_summaries(ctx)
    lines = _owned_lines(ctx).select(
        "source_file",
        F.col("owner").alias("claim_rownumber"),
        F.col("c1").alias("cpt"),
        F.coalesce(F.col("c2"), F.lit("")).alias("Mods"),
        F.col("c0").alias("dos"),
        F.col("c14").alias("reportingcode"),
        F.col("rownumber").alias("cptrownumber"),
    )
    claim_cols = [F.col(f"claim.{c}").alias(c) for c in CLAIM_FIELDS]
    with_lines = lines.join(summaries, key).select(
        "source_file",
        F.col("claim_rownumber").alias("rownumber"),
        *claim_cols,
        *LINE_FIELDS,
        *[F.col(f"range.{c}").alias(c) for c in RANGE_FIELDS],
    )
    lonely = summaries.where(F.col("lines") == 0).select(
        "source_file",
        F.col("claim_rownumber").alias("rownumber"),
        *claim_cols,
        *[F.lit(None).cast("string").alias(c) for c in ["cpt", "Mods", "dos", "reportingcode"]],
        F.lit(None).cast("long").alias("cptrownumber"),
        F.lit(None).cast("long").alias("dosrangerownumber"),
        *[F.lit(None).cast("string").alias(c) for c in ["DOSRange", "RenderingProvider", "location"]],
    )
    return with_lines.unionByName(lonely).select(*FLAT_COLUMNS)


def report_file_summary(ctx: DataFrame) -> DataFrame:
    """Per file: grid rows, claims, flattened rows, claims without lines, unparsed patients, orphan lines."""
    per_file = ctx.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("grid_rows"),
        F.count_if(F.col("is_claim")).alias("claims"),
        F.count_if(F.col("is_claim") & ~F.col("is_patient")).alias("unmatched_patients"),
        F.count_if(F.col("is_service_line") & F.col("owner").isNull()).alias("orphan_lines"),
        F.count_if(F.col("is_service_line") & F.col("owner").isNotNull()).alias("_owned_lines"),
    )
    lonely = (
        claim_summaries(ctx)
        .groupBy("source_file")
        .agg(F.count_if(F.col("lines") == 0).alias("claims_without_lines"))
    )
    return per_file.join(lonely, "source_file", "left").select(
        "source_file",
        "grid_rows",
        "claims",
        (F.col("_owned_lines") + F.coalesce(F.col("claims_without_lines"), F.lit(0))).alias("flattened_rows"),
        F.coalesce(F.col("claims_without_lines"), F.lit(0)).cast("long").alias("claims_without_lines"),
        "unmatched_patients",
        "orphan_lines",
    )


def claims_by_payer(flat: DataFrame) -> DataFrame:
    """Per report file and payer: claims, service lines and claims without lines."""
    per_claim = flat.groupBy("source_file", "insurancedetails", "rownumber").agg(
        F.count("cptrownumber").alias("_lines")
    )
    return per_claim.groupBy("source_file", "insurancedetails").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("_lines").cast("long").alias("service_lines"),
        F.count_if(F.col("_lines") == 0).alias("claims_without_lines"),
    )


#: Columns of :func:`claim_ageing` with the ages in days that they count.
AGE_BANDS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_91_120": (91, 120),
    "days_over_120": (121, 999_999_999),
}


def claim_ageing(ctx: DataFrame, insurers: DataFrame) -> DataFrame:
    """Per payer: distinct claims by age band, claims of unknown age, and the oldest.

    ``ctx`` needs claims with their neighbours above (:func:`report_context`).
    Claims only grow older, so one that was printed several times counts with
    its greatest age, under the payer named there.
    """
    claim_id = [py_strip(F.regexp_extract("c12", pat.CLAIM_SEARCH, part)).alias(name) for part, name in ((1, "number"), (2, "suffix"))]
    age = py_strip("c14")
    named = F.nullif(F.upper(py_strip(payer(F.col("c0_prev1"), F.col("c0_prev2")))), F.lit(""))
    printed = ctx.where("is_claim").select(
        *claim_id, F.when(age.rlike(r"\A[0-9]{1,9}\z"), age.cast("int")).alias("age"), named.alias("payer")
    )
    # The least of these is the oldest printing, then the first payer by name, null last.
    place = F.struct((-F.coalesce("age", F.lit(-1))).alias("older"), F.col("payer").isNull().alias("unnamed"), "payer", "age")
    claims = printed.groupBy("number", "suffix").agg(F.min(place).alias("last")).select("last.payer", "last.age")
    bands = [F.count_if(F.col("age").between(*days)).alias(name) for name, days in AGE_BANDS.items()]
    by_payer = claims.groupBy("payer").agg(
        F.count("*").alias("claims"), *bands, F.count_if(F.col("age").isNull()).alias("days_unknown"), F.max("age").alias("oldest")
    )
    known = insurers.select(F.upper(py_strip("payer_name")).alias("payer"), F.lit(True).alias("known")).distinct()
    return by_payer.join(known, "payer", "left").select(
        "payer", F.coalesce("known", F.lit(False)).alias("is_insurer"), "claims", *AGE_BANDS, "days_unknown", "oldest"
    )
