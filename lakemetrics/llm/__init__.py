"""Operators that turn a raw text corpus into training data.

Every operator takes DataFrames and returns DataFrames.  :mod:`.jobs` applies
each of them to a folder of tables."""
