"""Prepare text corpora for language-model training: filter, deduplicate, tokenize, pack, shard.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""
