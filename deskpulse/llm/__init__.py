"""Prepare a text corpus for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, and ``jobs`` applies them to stored
tables. Unless documented otherwise, null text is treated as empty, empty input produces empty
output, and extra columns are ignored regardless of their names.

Nothing outside this package imports it.
"""
