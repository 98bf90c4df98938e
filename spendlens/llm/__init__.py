"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and returns one; the (spark, tables_dir) entry
points over the ``documents``, ``conversations`` and ``embeddings`` tables are
in ``jobs``.
"""
