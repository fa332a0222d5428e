"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both may contain
duplicates and nulls: null text is treated as empty, and each row is a separate document. Other columns are passed
through or ignored, regardless of name. An operator that adds a column overwrites any existing column of that name.

Nothing else in the library depends on this package.
"""
