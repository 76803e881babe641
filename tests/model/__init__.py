"""Brute-force reference implementation in plain Python, processing one delivery, row and value at a time.

It shares no code with the library, so it serves as an independent test oracle for the set-based jobs.
"""
