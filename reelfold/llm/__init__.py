"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and ignore all other
columns regardless of name. Operators that compare documents use `doc_id` as the key; see
`corpus.deduplicate_by_doc_id`.
"""
