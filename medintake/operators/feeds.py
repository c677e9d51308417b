"""Delimited feeds read under a column spec, column mapping and text staging.

A column spec is a small table ``(spec_name, column_order, columnname,
datatype, nullable, tablecolumn)``.  It describes at most a few dozen
columns, so its rows are read on the driver to build the ``StructType`` and
the projection; the feed itself is parsed on executors with ``from_csv``.

Feeds can arrive as files (:func:`medintake.sources.feeds.read_spec_csv`) or,
as here, as a table of raw lines ``(file_name, line_number, line)``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medintake.functions.filenames import glob_to_regex
from medintake.functions.strings import py_strip
from medintake.operators.ordered import ordered_context, row_number_in_group

SUPPORTED_TYPES = {"StringType": T.StringType(), "IntegerType": T.IntegerType()}
DROP_MARKER = "notapplicable"

# An integer field: optional sign and ASCII digits; range is checked by try_cast.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class SpecColumn:
    order: int
    name: str
    datatype: str
    nullable: bool
    tablecolumn: str | None


class UnsupportedSpecType(ValueError):
    """A spec declares a datatype the loader cannot read."""


def spec_columns(specs: DataFrame, spec_name: str) -> list[SpecColumn]:
    """The spec's columns in ``column_order`` (a few dozen rows, read on the driver)."""
    rows = (
        specs.where(F.col("spec_name") == F.lit(spec_name))
        .select("column_order", "columnname", "datatype", "nullable", "tablecolumn")
        .distinct()
        .orderBy("column_order")
        .collect()
    )
    return [SpecColumn(r[0], r[1], r[2], bool(r[3]) if r[3] is not None else True, r[4]) for r in rows]


def spec_schema(columns: list[SpecColumn]) -> T.StructType:
    """``StructType`` of the spec; an unsupported datatype raises before any data is read."""
    fields = []
    for c in columns:
        if c.datatype not in SUPPORTED_TYPES:
            raise UnsupportedSpecType(f"column {c.name!r} has unsupported datatype {c.datatype!r}")
        fields.append(T.StructField(c.name, SUPPORTED_TYPES[c.datatype], c.nullable))
    return T.StructType(fields)


def spec_validation(specs: DataFrame) -> DataFrame:
    """Per spec: column count, whether every datatype is supported, the first bad one."""
    bad = ~F.col("datatype").isin(*SUPPORTED_TYPES)
    return (
        specs.groupBy("spec_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("columns"),
            F.min(F.when(bad, F.struct("column_order", "datatype"))).alias("_bad"),
        )
        .select(
            "spec_name",
            "columns",
            F.col("_bad").isNull().alias("valid"),
            F.col("_bad.datatype").alias("bad_type"),
        )
    )


def typed_field(field: T.StructField, text: Column) -> Column:
    if isinstance(field.dataType, T.IntegerType):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int")).alias(field.name)
    return text.alias(field.name)


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    delimiter: str,
    header: bool = False,
    quote: str = '"',
) -> DataFrame:
    """Parse raw feed lines ``(file_name, line_number, line)`` into typed columns.

    A trailing carriage return is removed and empty lines are skipped.  With
    ``header`` the first non-empty line of each file is dropped.  Fields
    bind by position; missing fields are null, extra fields are ignored, an
    empty field is null, and text is kept exactly (no white-space trimming).
    Integer fields accept an optional sign and ASCII digits within 32 bits;
    anything else becomes null without discarding the row.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = lines.select(
        "file_name", "line_number", F.regexp_replace("line", r"\r\z", "").alias("_line")
    ).where(F.col("_line") != F.lit(""))
    if header:
        firsts = rows.groupBy("file_name").agg(F.min("line_number").alias("line_number"))
        rows = rows.join(firsts, ["file_name", "line_number"], "left_anti")
    options = {
        "sep": delimiter,
        "quote": quote,
        "escape": quote,
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    ddl = ", ".join(f"`{f.name}` STRING" for f in text_schema.fields)
    parsed = rows.select(F.from_csv(F.col("_line"), F.lit(ddl), options).alias("_r"))
    return parsed.select(
        *[typed_field(f, F.nullif(F.col(f"_r.{f.name}"), F.lit(""))) for f in schema.fields]
    )


def select_feed_lines(lines: DataFrame, file_glob: str) -> DataFrame:
    """Lines of the feed files whose name matches the glob (case-sensitive)."""
    return lines.where(F.col("file_name").rlike(glob_to_regex(file_glob, ignore_case=False)))


def csv_spec_scan(
    lines: DataFrame,
    specs: DataFrame,
    spec_name: str = "demographics",
    delimiter: str = "|",
    header: bool = False,
    file_glob: str = "demographics_*.txt",
) -> DataFrame:
    """Read the feed files of one spec under the schema the spec declares."""
    schema = spec_schema(spec_columns(specs, spec_name))
    return parse_lines(select_feed_lines(lines, file_glob), schema, delimiter, header)


def column_mapping(columns: list[SpecColumn]) -> dict[str, str | None]:
    """``source -> target`` per spec column; ``None`` drops the column."""
    out: dict[str, str | None] = {}
    for c in columns:
        target = c.tablecolumn
        if target == DROP_MARKER:
            out[c.name] = None
        elif target is None or target.strip() == "":
            out[c.name] = c.name
        else:
            out[c.name] = target
    return out


def map_columns(df: DataFrame, mapping: dict[str, str | None]) -> DataFrame:
    """Drop and rename columns all at once; unknown spec entries are ignored.

    Renames are simultaneous, so ``a -> b`` with ``b -> a`` swaps the two.
    Two columns ending with one name is an error.
    """
    targets: list[tuple[str, str]] = []
    for name in df.columns:
        target = mapping.get(name, name)
        if target is None:
            continue
        targets.append((name, target))
    seen: dict[str, str] = {}
    for name, target in targets:
        if target in seen:
            raise ValueError(f"columns {seen[target]!r} and {name!r} would both be named {target!r}")
        seen[target] = name
    return df.select(*[F.col(f"`{n}`").alias(t) for n, t in targets])


def map_columns_spec(df: DataFrame, specs: DataFrame, spec_name: str = "demographics") -> DataFrame:
    return map_columns(df, column_mapping(spec_columns(specs, spec_name)))


def as_text(col: Column, dtype: T.DataType) -> Column:
    """Text form for a staging table: decimal integers, 'True'/'False', timestamps
    ``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the microseconds are not zero."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = col.cast("string")  # never through another time zone
        return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def stringify_nullify(df: DataFrame) -> DataFrame:
    """Every column as text, with null and '' as null (white space stays)."""
    return df.select(
        *[
            F.nullif(as_text(F.col(f"`{f.name}`"), f.dataType), F.lit("")).alias(f.name)
            for f in df.schema.fields
        ]
    )


def split_fields(line: Column, delimiter: str) -> tuple[Column, Column]:
    """Whether the quoting of ``line`` is sound, and its fields without their quotes.

    A field that starts with a double quote ends at the next one that is not
    doubled; delimiters inside it do not split, and a delimiter or the end of
    the line must follow.
    """
    mark = re.escape(delimiter)
    field = rf'"(?:[^"]|"")*+"|(?!")[^{mark}]*+'
    led = F.concat(F.lit(delimiter), line)  # every field then follows a delimiter
    fields = F.regexp_extract_all(led, F.lit(rf"(?s){mark}({field})"), F.lit(1))
    plain = F.transform(
        fields,
        lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return led.rlike(rf"(?s)\A(?:{mark}(?:{field}))*+\z"), plain


def check_lines(lines: DataFrame, columns: list[SpecColumn], delimiter: str, header: bool = False) -> DataFrame:
    """Data lines with their ``fields`` and, where they break the spec, ``reason`` and ``columnname``.

    Reasons, the first that applies: ``bad_quote``; ``field_count`` (not one
    field for each column); then, column by column, ``missing`` (empty where
    the spec demands a value) and ``not_integer``.  One trailing carriage
    return is no part of a line, and empty lines are no data.  With
    ``header`` a file's line 1 holds names.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    sound, fields = split_fields(text, delimiter)
    rows = lines.where(text != "").where(F.col("line_number") > 1 if header else F.lit(True))
    rows = rows.select("file_name", "line_number", "line", sound.alias("_sound"), fields.alias("fields"))

    def fault(reason: str, column: str | None = None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("columnname"))

    faults = [F.when(~F.col("_sound"), fault("bad_quote")), F.when(F.size("fields") != len(columns), fault("field_count"))]
    for position, column in enumerate(columns):
        value = F.get("fields", F.lit(position))
        if not column.nullable:
            faults.append(F.when(value == "", fault("missing", column.name)))
        if column.datatype == "IntegerType":
            whole = value.rlike(INTEGER_TEXT) & value.try_cast("int").isNotNull()
            faults.append(F.when((value != "") & ~whole, fault("not_integer", column.name)))
    return rows.withColumn("_fault", F.coalesce(*faults)).select(
        "file_name", "line_number", "line", "fields", "_fault.reason", "_fault.columnname"
    )


def table_rows(checked: DataFrame, columns: list[SpecColumn]) -> DataFrame:
    """The sound lines of :func:`check_lines`, typed and mapped to the columns of their table."""
    schema = spec_schema(columns)
    typed = checked.where(F.col("reason").isNull()).select(
        *[typed_field(f, F.nullif(F.get("fields", F.lit(i)), F.lit(""))) for i, f in enumerate(schema.fields)]
    )
    return map_columns(typed, column_mapping(columns))


def account_versions(checked: DataFrame, columns: list[SpecColumn]) -> DataFrame:
    """The lines of :func:`check_lines` at which an account's details change, numbered from 1.

    Adds to the details ``account``, ``version`` and the line's ``file_name``
    and ``line_number``.  Accounts lose surrounding white space.  An account's
    lines are ordered by file name, then line number, so the order in which
    files were loaded does not matter.  Columns that the spec drops are left
    out.
    """
    kept = {c.name for c in columns if c.tablecolumn != DROP_MARKER}
    fields = [typed_field(f, F.nullif(F.get("fields", F.lit(i)), F.lit(""))) for i, f in enumerate(spec_schema(columns))]
    details = [c.name for c in columns if c.name in kept and c.name != "account"]
    place = F.struct("file_name", "line_number").alias("place")
    # Lines of one file in ranges of 65,536, so that a large account is compared in many tasks.
    chunk = F.struct("place.file_name", F.shiftright("place.line_number", 16).alias("part"))
    lines = checked.where(F.col("reason").isNull()).select(place, *fields)
    lines = lines.select("place", py_strip("account").alias("account"), F.struct(*details).alias("details"))
    compared = ordered_context(lines, ["account"], "place", lag_cols=["details"], chunk=chunk)
    changed = compared.where(~F.col("details").eqNullSafe(F.col("details_prev1"))).drop("details_prev1")
    numbered = row_number_in_group(changed, ["account"], "place", "version", chunk=chunk)
    return numbered.select("account", F.col("version").cast("int").alias("version"), "details.*", "place.*")


def with_current(versions: DataFrame) -> DataFrame:
    """Add ``is_current``: true for the last version of each account."""
    last = versions.groupBy(F.col("account").alias("_account")).agg(F.max("version").alias("_last"))
    joined = versions.join(last, F.col("account") == F.col("_account"))
    return joined.withColumn("is_current", F.col("version") == F.col("_last")).drop("_account", "_last")
