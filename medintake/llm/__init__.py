"""Preparation of large text collections for language-model training.

Each module holds one operator over a table of documents; ``queries`` runs
them over a table folder.  Nothing outside this package imports it.
"""
