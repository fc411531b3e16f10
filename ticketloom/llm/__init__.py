"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read no other columns
unless documented, so extra columns may have any name. All operators follow two rules:

- Null text is treated as an empty string, and input text is never truncated.
- ``doc_id`` is the primary key. Rows with a null id are dropped, and rows that share an id are deduplicated by
  keeping the one with the lexicographically greatest text.

Nothing else in the library imports this package.
"""
