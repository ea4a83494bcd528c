"""Operators that turn a raw text corpus into training data for language models.

Text operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others. A *word* is a sequence of
characters other than ASCII whitespace. Nothing else in the library depends on this package.
"""
