"""medintake: medical-billing intake jobs on Spark DataFrames.

The package turns print-style claim reports into one row per service line,
finds orders that still lack documents, matches landed document files to
orders, loads delimited feeds under a column spec, and runs text, set and
matrix jobs over large tables.  Every job is a plain ``DataFrame ->
DataFrame`` function (``medintake.operators``) composed into runnable plans
(``medintake.plans``) that read Parquet tables from a folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
