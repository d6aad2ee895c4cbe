"""Operators that turn a raw text corpus into training data for language models.

Each operator is a DataFrame transformation; :mod:`rentloom.llm.queries` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""
