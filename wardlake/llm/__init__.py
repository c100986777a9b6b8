"""Text corpus preparation for LLM training: filtering, deduplication and token files.

No other part of the library imports this package. Its operators take DataFrames of documents with
an integer `doc_id` and a string `text` column. Unless documented otherwise, operators pass all
other columns through, and added columns overwrite existing columns of the same name.
"""
