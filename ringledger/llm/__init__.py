"""Operators that prepare language model training data from a corpus of texts, pages and embeddings.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Every input row is processed, including duplicates and rows with null ids. Repeated rows are exact duplicates.
- Operators that add columns preserve the input columns, except those whose names collide with output columns.
"""
