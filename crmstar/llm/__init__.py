"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames (documents have ``doc_id`` and ``text``) and
returns a DataFrame; ``queries`` applies each of them to stored tables.
"""
