"""Detect and redact credentials in text."""
