"""Text corpus preparation for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) and the query that applies it to
a whole stored table.
"""
