"""Text operators for preparing language-model training data.

Each module holds one operator over a table of documents; ``jobs`` applies them to the standard
tables.  Operators take DataFrames and column names, handle null and empty texts, and leave
columns they do not know alone.
"""
