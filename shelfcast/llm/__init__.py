"""Cleaning, deduplicating, mixing and sharding text corpora for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They process
texts without truncation, treat null text as empty, and return no rows for empty input. Reporting
operators ignore extra columns, while operators that filter or rewrite documents pass them through,
so column names never collide. ``queries`` runs each operator on a directory of input tables.
"""
