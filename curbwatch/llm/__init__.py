"""Text corpus preprocessing for language-model training: deduplication, filtering, scoring and tokenisation.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and processes the full text. Unless documented otherwise:

- It returns one row per input row, so empty input produces an empty result.
- Null text is treated as empty, and a null ``doc_id`` sorts last.
- Rows with the same ID and text are treated as one document and all receive the same result. Rows with the same ID
  but different text are separate documents, ordered by text hash.
- Other columns are ignored regardless of name. The ``keep_*`` and ``drop_*`` filters pass them through unchanged.
"""
