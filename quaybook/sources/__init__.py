"""Data sources: input tables, landing folders, web feeds, and parsers for binary file content.

The parsers take a DataFrame with a binary `content` column and pass its other columns through. An invalid file
is flagged with a `reason` instead of raising an error, so it cannot fail the rest of the batch.
"""
