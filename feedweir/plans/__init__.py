"""Batch jobs. Each job reads from a `Warehouse`, composes operators and commits its output tables together."""
