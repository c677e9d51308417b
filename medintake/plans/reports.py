"""Runnable claim-report jobs over the ``report_cells`` grid table.

Each function reads ``report_cells`` from ``tables_dir`` and returns one
result.  The DuckDB statements below restate the results independently:
plain windows over whole files, and a range join for claim ownership,
with the report patterns written for RE2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medintake.operators import reports as ops
from medintake.operators.ordered import DEFAULT_CHUNK_ROWS
from medintake.sources.tables import materialize, read_table


def report_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_cells")


def report_context(
    spark: SparkSession, tables_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS, shared: bool = False
) -> DataFrame:
    """Grid rows with owners and neighbours; the window's own shuffle spreads the work.

    With ``shared`` the rows are written once to the checkpoint folder, for
    jobs that read them in several branches (claims, lines, ranges).
    """
    ctx = ops.report_context(read_table(spark, tables_dir, "report_cells"), chunk_rows)
    return materialize(ctx, "report-context") if shared else ctx


def classify_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim, patient-header, service-line and date-of-service-range flags of every report row."""
    return ops.classify_report_rows(report_cells(spark, tables_dir))


def parse_patient_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name parts, SSN, patient id and trailing details of each patient-header cell."""
    return ops.parse_patient_header(report_cells(spark, tables_dir))


def parse_claim_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim number and suffix found in each claim-id cell."""
    return ops.parse_claim_id(report_cells(spark, tables_dir))


def extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file: rows containing the patient and the claim pattern, and whether they agree."""
    return ops.extraction_audit(report_cells(spark, tables_dir))


def audit_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows holding the claim pattern but not the patient pattern, or the reverse, numbered from 1 per file."""
    return ops.audit_mismatch_rows(report_cells(spark, tables_dir))


def payer_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payer of each claim, from the first or second row above it."""
    return ops.payer_lookback(report_context(spark, tables_dir))


def provider_location_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rows with provider and location borrowed from the row above when missing."""
    return ops.provider_location_fallback(report_context(spark, tables_dir))


def claim_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owning claim and the next claim of every report row at or below a file's first claim."""
    return ops.claim_segments(report_context(spark, tables_dir))


def claim_line_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim with each service line it owns; a claim owning none gives one row."""
    return ops.claim_line_range_join(report_context(spark, tables_dir, shared=True))


def claim_first_dos_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim's first owned date-of-service range row, with provider and location."""
    return ops.claim_first_dos_range(report_context(spark, tables_dir))


def flatten_claim_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report claim and service line, with payer, patient parts and first range."""
    return ops.flatten_claim_report(report_context(spark, tables_dir, shared=True))


def report_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file: rows, claims, flattened rows, claims without lines, unparsed patients, orphan lines."""
    return ops.report_file_summary(report_context(spark, tables_dir, shared=True))


def claim_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reported claims each payer has, by age, and how old the oldest is."""
    return ops.claim_ageing(report_context(spark, tables_dir), read_table(spark, tables_dir, "insurers"))


# --- DuckDB restatements -------------------------------------------------
# RE2 forms of the report patterns with the classes above: \w is
# [\pL\pN_], \s the str.isspace set, \d \p{Nd}; '$' also matches before one
# final line feed, written as \n?$.
_S = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SC = _S[1:-1]
_D = r"\p{Nd}"
_PATIENT = (
    rf"([\pL\pN_{_SC}-]+), ([\pL\pN_{_SC}]+) \[({_D}{{3}}-{_D}{{2}}-{_D}{{4}}{_S}?|None{_S})"
    rf"/({_S}?{_D}+{_S}?)(.*)"
)
_CLAIM = rf"({_S}?{_D}+{_S}?)-({_S}?[A-Z]{_S}?)"
_LINE = rf"^{_D}{{2}}/{_D}{{2}}/{_D}{{2}}\n?$"
_RANGE = rf"^{_S}?{_D}{{2}}/{_D}{{2}}/{_D}{{2}}{_S}?-{_S}?{_D}{{2}}/{_D}{{2}}/{_D}{{2}}{_S}?\n?$"

FLAGS_SQL = f"""
SELECT *,
  coalesce(regexp_matches(c12, '^{_CLAIM}'), false) AS is_claim,
  coalesce(regexp_matches(c0, '^{_PATIENT}'), false) AS is_patient,
  coalesce(regexp_matches(c0, '{_LINE}'), false) AS is_service_line,
  coalesce(regexp_matches(c9, '{_RANGE}'), false) AS is_dos_range,
  lag(c0, 1) OVER w AS p1, lag(c0, 2) OVER w AS p2, lag(c4, 1) OVER w AS p4
FROM report_cells
WINDOW w AS (PARTITION BY source_file ORDER BY rownumber)
"""

CLASSIFY_REPORT_ROWS_SQL = f"""
SELECT source_file, rownumber, is_claim, is_patient, is_service_line, is_dos_range
FROM ({FLAGS_SQL})
"""

PARSE_PATIENT_HEADER_SQL = f"""
SELECT source_file, rownumber, m AS matched,
  CASE WHEN m THEN regexp_extract(c0, '^{_PATIENT}', 1) END AS FirstName,
  CASE WHEN m THEN regexp_extract(c0, '^{_PATIENT}', 2) END AS LastName,
  CASE WHEN m THEN regexp_extract(c0, '^{_PATIENT}', 3) END AS SSN,
  CASE WHEN m THEN regexp_extract(c0, '^{_PATIENT}', 4) END AS PatientID,
  CASE WHEN m THEN regexp_extract(c0, '^{_PATIENT}', 5) END AS otherdetails
FROM (SELECT *, regexp_matches(c0, '^{_PATIENT}') AS m FROM report_cells WHERE c0 IS NOT NULL)
"""

PARSE_CLAIM_ID_SQL = f"""
SELECT source_file, rownumber, c12 AS claimdetails,
  CASE WHEN m THEN regexp_extract(c12, '{_CLAIM}', 1) END AS claim_number,
  CASE WHEN m THEN regexp_extract(c12, '{_CLAIM}', 2) END AS claim_suffix
FROM (SELECT *, regexp_matches(c12, '{_CLAIM}') AS m FROM report_cells WHERE c12 IS NOT NULL)
"""

EXTRACTION_AUDIT_SQL = f"""
SELECT source_file, patient_rows, claim_rows, patient_rows = claim_rows AS counts_match
FROM (
  SELECT source_file,
    count(*) FILTER (WHERE regexp_matches(c0, '{_PATIENT}')) AS patient_rows,
    count(*) FILTER (WHERE regexp_matches(c12, '{_CLAIM}')) AS claim_rows
  FROM report_cells GROUP BY source_file
)
"""

AUDIT_MISMATCH_ROWS_SQL = f"""
SELECT source_file, audit_row,
  CASE WHEN c THEN 'missing_patient' ELSE 'missing_claim' END AS side
FROM (
  SELECT source_file,
    rank() OVER (PARTITION BY source_file ORDER BY rownumber) AS audit_row,
    coalesce(regexp_matches(c0, '{_PATIENT}'), false) AS p,
    coalesce(regexp_matches(c12, '{_CLAIM}'), false) AS c
  FROM report_cells
)
WHERE p <> c
"""

_CLAIMS_SQL = f"""
SELECT source_file, rownumber AS crn,
  lead(rownumber) OVER (PARTITION BY source_file ORDER BY rownumber) AS nrn
FROM ({FLAGS_SQL}) WHERE is_claim
"""

PAYER_LOOKBACK_SQL = f"""
SELECT source_file, rownumber,
  CASE WHEN p1 IS NOT NULL AND p1 <> '' THEN p1 ELSE p2 END AS insurancedetails
FROM ({FLAGS_SQL}) WHERE is_claim
"""

PROVIDER_LOCATION_FALLBACK_SQL = f"""
SELECT source_file, rownumber, c9 AS DOSRange,
  coalesce(c4, p4) AS RenderingProvider, coalesce(c0, p1) AS location
FROM ({FLAGS_SQL}) WHERE is_dos_range
"""

CLAIM_SEGMENTS_SQL = f"""
SELECT g.source_file, g.rownumber, c.crn AS claim_rownumber, c.nrn AS next_claim_rownumber
FROM report_cells g JOIN ({_CLAIMS_SQL}) c
  ON g.source_file = c.source_file AND g.rownumber >= c.crn AND (c.nrn IS NULL OR g.rownumber < c.nrn)
"""

CLAIM_LINE_RANGE_JOIN_SQL = f"""
WITH f AS ({FLAGS_SQL}), c AS ({_CLAIMS_SQL})
SELECT c.source_file, c.crn AS claim_rownumber, l.rownumber AS cptrownumber
FROM c LEFT JOIN (SELECT * FROM f WHERE is_service_line) l
  ON l.source_file = c.source_file AND l.rownumber >= c.crn AND (c.nrn IS NULL OR l.rownumber < c.nrn)
"""

_FIRST_RANGE_SQL = f"""
SELECT source_file, claim_rownumber, dosrangerownumber, DOSRange, RenderingProvider, location
FROM (
  SELECT c.source_file, c.crn AS claim_rownumber, r.rownumber AS dosrangerownumber, r.c9 AS DOSRange,
    coalesce(r.c4, r.p4) AS RenderingProvider, coalesce(r.c0, r.p1) AS location,
    row_number() OVER (PARTITION BY c.source_file, c.crn ORDER BY r.rownumber) AS k
  FROM c JOIN (SELECT * FROM f WHERE is_dos_range) r
    ON r.source_file = c.source_file AND r.rownumber >= c.crn AND (c.nrn IS NULL OR r.rownumber < c.nrn)
) WHERE k = 1
"""

CLAIM_FIRST_DOS_RANGE_SQL = f"""
WITH f AS ({FLAGS_SQL}), c AS ({_CLAIMS_SQL})
{_FIRST_RANGE_SQL}
"""

FLATTEN_CLAIM_REPORT_SQL = f"""
WITH f AS ({FLAGS_SQL}), c AS ({_CLAIMS_SQL}), r AS ({_FIRST_RANGE_SQL})
SELECT k.source_file, k.rownumber,
  CASE WHEN k.p1 IS NOT NULL AND k.p1 <> '' THEN k.p1 ELSE k.p2 END AS insurancedetails,
  k.c0 AS patientdetails, k.c4 AS PatientDOB, k.c6 AS PolicyNumber, k.c14 AS ClaimAge,
  k.is_patient AS ispatientPatternMatch, k.c12 AS claimdetails,
  CASE WHEN k.is_patient THEN regexp_extract(k.c0, '^{_PATIENT}', 1) END AS FirstName,
  CASE WHEN k.is_patient THEN regexp_extract(k.c0, '^{_PATIENT}', 2) END AS LastName,
  CASE WHEN k.is_patient THEN regexp_extract(k.c0, '^{_PATIENT}', 3) END AS SSN,
  CASE WHEN k.is_patient THEN regexp_extract(k.c0, '^{_PATIENT}', 4) END AS PatientID,
  CASE WHEN k.is_patient THEN regexp_extract(k.c0, '^{_PATIENT}', 5) END AS otherdetails,
  l.c1 AS cpt,
  CASE WHEN l.rownumber IS NOT NULL THEN coalesce(l.c2, '') END AS Mods,
  l.c0 AS dos, l.c14 AS reportingcode, l.rownumber AS cptrownumber,
  CASE WHEN l.rownumber IS NOT NULL THEN r.dosrangerownumber END AS dosrangerownumber,
  CASE WHEN l.rownumber IS NOT NULL THEN r.DOSRange END AS DOSRange,
  CASE WHEN l.rownumber IS NOT NULL THEN r.RenderingProvider END AS RenderingProvider,
  CASE WHEN l.rownumber IS NOT NULL THEN r.location END AS location
FROM (SELECT f.*, c.nrn FROM f JOIN c ON f.source_file = c.source_file AND f.rownumber = c.crn) k
LEFT JOIN (SELECT * FROM f WHERE is_service_line) l
  ON l.source_file = k.source_file AND l.rownumber >= k.rownumber AND (k.nrn IS NULL OR l.rownumber < k.nrn)
LEFT JOIN r ON r.source_file = k.source_file AND r.claim_rownumber = k.rownumber
"""

REPORT_FILE_SUMMARY_SQL = f"""
WITH f AS ({FLAGS_SQL}), c AS ({_CLAIMS_SQL}),
first_claim AS (SELECT source_file, min(crn) AS fc FROM c GROUP BY 1),
lines_per_claim AS (
  SELECT c.source_file, c.crn, count(l.rownumber) AS n
  FROM c LEFT JOIN (SELECT * FROM f WHERE is_service_line) l
    ON l.source_file = c.source_file AND l.rownumber >= c.crn AND (c.nrn IS NULL OR l.rownumber < c.nrn)
  GROUP BY 1, 2
),
per_claim AS (
  SELECT source_file, sum(greatest(n, 1)) AS flattened_rows, count(*) FILTER (WHERE n = 0) AS claims_without_lines
  FROM lines_per_claim GROUP BY 1
)
SELECT f.source_file,
  count(*) AS grid_rows,
  count(*) FILTER (WHERE is_claim) AS claims,
  coalesce(any_value(p.flattened_rows), 0)::BIGINT AS flattened_rows,
  coalesce(any_value(p.claims_without_lines), 0)::BIGINT AS claims_without_lines,
  count(*) FILTER (WHERE is_claim AND NOT is_patient) AS unmatched_patients,
  count(*) FILTER (WHERE is_service_line AND (fc.fc IS NULL OR f.rownumber < fc.fc)) AS orphan_lines
FROM f LEFT JOIN first_claim fc ON fc.source_file = f.source_file
LEFT JOIN per_claim p ON p.source_file = f.source_file
GROUP BY f.source_file
"""


def report_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid row with its position in the file counted from 1 (blank rows included)."""
    from medintake.operators.ordered import rank_in_group

    cells = read_table(spark, tables_dir, "report_cells").select("source_file", "rownumber")
    return rank_in_group(cells, ["source_file"], "rownumber", "row_position")


REPORT_ROW_NUMBERS_SQL = """
SELECT source_file, rownumber, rank() OVER (PARTITION BY source_file ORDER BY rownumber) AS row_position
FROM report_cells
"""


def claims_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file and payer: claims, service lines and claims without lines."""
    return ops.claims_by_payer(flatten_claim_report(spark, tables_dir))


CLAIMS_BY_PAYER_SQL = f"""
SELECT source_file, insurancedetails, count(*) AS claims, CAST(sum(n) AS BIGINT) AS service_lines,
  count(*) FILTER (WHERE n = 0) AS claims_without_lines
FROM (
  SELECT source_file, insurancedetails, rownumber, count(cptrownumber) AS n
  FROM ({FLATTEN_CLAIM_REPORT_SQL}) GROUP BY source_file, insurancedetails, rownumber
) GROUP BY source_file, insurancedetails
"""


def write_flattened_reports(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write flattened claim rows as Parquet, one folder per report file, and read them back.

    Rows are first put in order of report and row number.  A report's rows
    then lie together, in few files, and a very large report is still written
    by many tasks.  They are found under ``source_file=<name>``.
    """
    flat = flatten_claim_report(spark, tables_dir)
    flat.repartitionByRange("source_file", "rownumber").write.mode("overwrite").partitionBy("source_file").parquet(out_path)
    # The schema keeps file names as text (no partition type inference).
    return spark.read.schema(flat.schema).parquet(out_path).select(*ops.FLAT_COLUMNS)
