"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` and `text`. Nothing else in the library depends on this package.
"""
