"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
named tables of a folder.  Nothing else in the library imports this package.
"""
