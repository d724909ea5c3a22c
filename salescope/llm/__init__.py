"""Preparing text for training language models: cleaning, deduplication, tokens.

Each module holds one operator that takes DataFrames and returns one. Columns
are named by arguments (``doc_id`` and ``text`` by default), rows may hold
nulls anywhere, and nothing but the named columns is read, so further columns
with any names do no harm.
"""
