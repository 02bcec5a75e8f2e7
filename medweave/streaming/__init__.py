"""Structured Streaming jobs that update tables incrementally.

Results are independent of row order and micro-batch boundaries, and late data is never dropped. That rules out
watermarks, so a state store would grow without bound. State is kept in tables instead, and each micro-batch reads
only the part it affects. Each job stores its checkpoint next to its tables and writes by upsert, so it resumes
after a restart without losing or duplicating rows.
"""
