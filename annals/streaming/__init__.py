"""Structured Streaming jobs that incrementally update warehouse tables.

Late data is never dropped, so there are no watermarks: the final tables are the same regardless of
arrival order and batch size. Each job checkpoints to its warehouse and resumes from there on
restart. A micro-batch writes rows only for the entities it affects.
"""
