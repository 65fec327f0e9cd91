"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and returns a DataFrame. A null text counts as empty, ids are
unique and not null, and extra columns never change a result.
"""
