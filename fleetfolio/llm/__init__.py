"""Operators that prepare text for training language models.

A document table has an integer ``doc_id`` and a ``text`` column. Operators that return documents pass all
other columns through regardless of name, and an output column overwrites any input column with the same name.
Nothing else in the library depends on this package.
"""
