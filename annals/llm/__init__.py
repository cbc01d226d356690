"""Operators that prepare a text corpus for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every row is treated as a
document, even if its ID is null or duplicated. Other columns are never read, so they cannot cause
name collisions: reports omit them, and filters pass them through unchanged.
"""
