"""Preparation of language-model training text: filtering, deduplication, scoring, formatting and mixing.

Every operator takes DataFrames and returns a DataFrame.  The text operators
read ``doc_id`` and ``text`` and ignore all other columns unless they say so; a
null text counts as empty.
"""
