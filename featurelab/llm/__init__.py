"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer `doc_id` column and a `text` column, and handles edge cases as follows:

- Null text is treated as an empty string. Text is never truncated.
- A null `doc_id` sorts after all other ids and is returned as null.
- Rows that share a `doc_id` are each evaluated on their own text, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Columns not mentioned in an operator's docstring never affect its result, regardless of their names. Filters pass
  them through unchanged; reports omit them.
"""
