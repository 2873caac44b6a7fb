"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenisation.

Operators take documents as a DataFrame with a ``text`` column and, where documented, an integer
``doc_id``. Null text is treated as an empty string, text is never truncated, and an empty input
produces an empty result. An operator that adds columns preserves the existing ones, replacing
any that share a name with an added column.

Nothing else in the library depends on this package.
"""
