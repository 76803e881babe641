"""Near-duplicate detection for documents and lines.

The operators scan their input several times, and a retried task must read its rows in the same order.
Pass a DataFrame read from storage or a checkpoint, not the output of a shuffle.
"""
