"""Runnable jobs: each function takes ``(spark, tables_dir, **params)`` and returns a DataFrame.

``orders`` (worklist), ``reports`` (claim reports), ``documents`` (landed
files and loads), ``collection`` (what to fetch and its names), ``feeds``
(spec-driven feeds and table copies), ``staging`` (text
staging), ``text``, ``matrix``, ``prior_auth`` and ``pages``.
"""
