"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies each operator
to the tables of a folder. The rest of the library does not import this package.
"""
