"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `jobs` applies each operator to a directory of
tables. Operators that add columns overwrite any input column of the same name, and the others read
only the specified columns, so extra input columns never cause conflicts.
"""
