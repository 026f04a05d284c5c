"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless noted otherwise:

- Null text is treated as empty, text is never truncated, and empty input produces an empty
  result. Invalid UTF-8 bytes are decoded as U+FFFD.
- Reporting operators read only their documented input columns and return their own schema.
  Operators that filter or edit documents preserve all input columns, regardless of name.
- Token ids are stored in a binary column ``ids``, as little-endian unsigned 32-bit integers.

Nothing else in the library depends on this package.
"""
