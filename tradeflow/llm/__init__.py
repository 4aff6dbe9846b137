"""Operators that prepare text and vectors for training language models.

Each module is one operator; nothing else in the library imports this package.
"""
