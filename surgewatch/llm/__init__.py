"""Operators for preparing language-model training data: cleaning, scanning,
de-duplicating, mixing and packing a corpus of documents.

Each operator takes a DataFrame and column names and returns its own columns
only, so further columns of the input never clash with them. Rows with a null
text count as empty texts unless the operator says otherwise. ``jobs`` applies
the operators to stored tables.
"""
