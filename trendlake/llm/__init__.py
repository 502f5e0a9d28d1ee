"""Operators that prepare a text corpus for training language models.

They take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Rows with a null ``doc_id`` are excluded from every result.
- Null text is treated as an empty string. Text is never truncated on read.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
