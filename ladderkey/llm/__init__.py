"""Prepare text corpora for language-model training: filtering, deduplication, mixing, sharding and encoding.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Operators that add columns
preserve all input rows and columns. An input column with the same name as an added column is overwritten; no other
name conflicts can occur. Empty input produces an empty result with the usual schema.
"""
