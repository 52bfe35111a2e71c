"""Operators that prepare text for training language models.

Every operator takes DataFrames and returns a DataFrame; none reads a table by
itself.  ``queries`` holds thin jobs that apply them to a folder of tables.
Nothing outside this subpackage imports it.
"""
