"""Text corpus preparation for language model training.

Every operator takes DataFrames and returns a DataFrame; `jobs` applies them to stored tables.
Nothing else in the library depends on this package.
"""
