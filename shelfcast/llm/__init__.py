"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, null text is
treated as empty, texts are never truncated, empty input produces empty output, and other columns are never read.
Columns added by an operator overwrite input columns of the same name.

Nothing else in the library imports this subpackage.
"""
