"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame, reads only the columns
it names (others may be there, under any name) and keeps every input row.
``jobs`` applies each one to the stored tables.
"""
