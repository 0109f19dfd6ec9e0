"""Operators that turn a table of documents into training data for a language model.

Each takes a DataFrame with the columns `doc_id` and `text`. Unless documented otherwise:

- null text is treated as empty, and long texts are never truncated;
- null or duplicate `doc_id` values are passed through, and each input row yields one output row;
- other columns are not read, so their names and null values have no effect, and filters return
  them unchanged;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
