"""Structured Streaming jobs: feeds that arrive over time, with restarts.

Each job reads a landing folder as a file stream with a fixed schema, checkpoints its progress, and merges every
micro-batch into a plain table. Merging the same batch again changes nothing, so a restart never loses or doubles a row.
"""
