"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns and follow these conventions unless documented otherwise:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or non-unique. Each row is still a document, and a repeated row counts as a duplicate.
- Empty input produces empty output.
- Extra columns are never read, regardless of their names. Functions that return documents pass them through.
"""
