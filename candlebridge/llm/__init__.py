"""Operators that prepare text corpora for training language models.

Each module holds one operator (or two that share their core) as a function
of a documents DataFrame; ``queries`` applies them to a folder of tables.
Nothing else in the library imports this package.
"""
