"""Operators that prepare text for training language models.

Every operator takes DataFrames and returns a DataFrame; `queries` applies each
of them, with production parameters, to a folder of tables.
"""
