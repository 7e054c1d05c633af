"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents`` and ``pages`` tables with production parameters.
"""
