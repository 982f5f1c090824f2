"""Operators that turn web pages and raw documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. All operators treat null
text as empty, process texts without truncation, and return an empty result for empty input. Extra
columns may have any name: reports ignore them, and functions that return documents pass them
through.
"""
