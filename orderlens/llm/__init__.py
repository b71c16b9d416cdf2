"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. ``queries`` holds the
ready-to-run jobs over a folder of tables.
"""
