"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators share these conventions:

- They read a text column and, where needed, an integer id column; both names are configurable.
- Null text is treated as an empty string, and texts are never truncated.
- Duplicate rows and null ids get no special handling, and empty input produces an empty result.
- An operator that adds columns overwrites input columns of the same names and preserves the rest.
"""
