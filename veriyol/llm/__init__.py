"""Operators for preparing text corpora for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions; ``jobs`` applies them to
the stored tables. Nothing else in the library imports this subpackage.
"""
