"""Turn web pages and documents into training data for language models: extract, filter, deduplicate and pack.

Operators that compare documents accept any DataFrame with an integer ``doc_id`` column and a ``text`` column, and
handle edge cases the same way:

* Null text is treated as empty, and text is never truncated.
* Rows with a null ``doc_id`` cannot be referenced and are ignored. Rows with the same ``doc_id`` are deduplicated,
  keeping the lexicographically greatest text.
* Other columns are neither read nor returned, so they cannot cause name collisions.
* Empty input produces an empty result.
"""
