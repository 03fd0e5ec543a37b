"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Scoring
operators return the id with their results; filtering and editing operators preserve all input
columns, including any extra ones. Nothing in the rest of the library depends on this package.
"""
