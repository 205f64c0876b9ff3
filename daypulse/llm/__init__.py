"""Operators for preparing language-model training text.

Every operator takes DataFrames and returns DataFrames. Documents come as
rows with ``doc_id`` and ``text``; other columns are ignored by an operator
and never clash with its own. ``queries`` applies the operators to the
stored tables.
"""
