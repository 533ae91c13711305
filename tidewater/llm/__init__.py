"""Operators for building language-model training data from document tables.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables. Nothing outside this package imports it.
"""
