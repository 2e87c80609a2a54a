"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and, for sharding and mixing, a ``source``.
Unless documented otherwise, all operators handle edge cases the same way:

- null text is treated as empty, and texts are never truncated;
- ``doc_id`` may be null or duplicated, and every input row gets its own result;
- an input column with the same name as an output column is overwritten, and other columns are unchanged;
- empty input produces an empty DataFrame with the usual schema.
"""
