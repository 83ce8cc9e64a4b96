"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Every row is a separate document, even if its id is null or duplicated.
- A null text is treated as an empty string.
- Columns that an operator adds overwrite input columns of the same name.
- Texts, words and shingles are compared by their 64-bit hashes.
"""
