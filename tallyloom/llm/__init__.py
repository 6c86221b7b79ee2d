"""Text corpus preparation for language model training: filter, deduplicate, pseudonymize, pack.

Conventions shared by all operators:

- A document is a row with ``doc_id`` and ``text``. Null text is treated as an empty string.
- Every row is a separate document, even if its id is null or duplicated.
- Other columns are passed through, unless an output column with the same name overwrites them.
- Empty input produces an empty result with the usual output schema.
"""
