"""Operators that turn a raw text corpus into training data for language models.

All operators take DataFrames with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Empty input yields an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. If an operator passes them through,
  its output columns overwrite any with the same name.
- Row-wise operators return a result for every row, including rows with a null or duplicate id.
  Cross-row operators drop rows with a null id and deduplicate by id.

Nothing else in gridweek depends on this package.
"""
