"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search.

Operators read `doc_id`, `text` and any other columns listed in their docstrings. All follow these rules:

- Rows with a null id are dropped, since results cannot refer to them.
- Null text is treated as an empty string. Text is never truncated.
- Other columns are never read, so they cannot cause name collisions.
- Empty input produces an empty result with the same output schema.
"""
