"""Preparing text, pages and vectors as training data for language models.

Each module holds one operator on DataFrames; :mod:`mercato.llm.queries` applies them to
the tables of a source folder. Nothing else in the library imports this package.
"""
