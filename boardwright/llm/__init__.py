"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Both are
nullable, and duplicate ids and rows are allowed. Operators that add columns overwrite those with
the same name and preserve the rest. Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
