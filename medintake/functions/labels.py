"""File-name slugs for scraped document labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medintake.functions.strings import py_strip

# Longest label prefix (in slug characters) that enters a document name.
BASE_NAME_LIMIT = 60


def slugify(col: Column | str) -> Column:
    """Trim, lower-case, replace runs outside ``[a-z0-9]`` by '_', trim '_'; '' -> 'document'.

    Non-ASCII letters act as separators.  Slugging a slug changes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(F.lower(py_strip(c)), "[^a-z0-9]+", "_")
    s = F.btrim(s, F.lit("_"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(s == F.lit(""), F.lit("document")).otherwise(s)


def document_base(label: Column | str, default_base: Column | str) -> Column:
    """Name base from a label: slug of the first 60 slug characters, else the default."""
    lab = F.col(label) if isinstance(label, str) else label
    dflt = F.col(default_base) if isinstance(default_base, str) else default_base
    usable = lab.isNotNull() & (py_strip(lab) != F.lit(""))
    return F.when(usable, slugify(F.substring(slugify(lab), 1, BASE_NAME_LIMIT))).otherwise(dflt)
