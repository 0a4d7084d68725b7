"""Structured Streaming jobs over landed tables.

Every job reads a landed table as a file stream with a declared schema,
keeps its progress in a checkpoint folder, and applies each micro-batch with
an idempotent merge, so a restart after a failure (which may replay the last
micro-batch) neither loses nor double-counts rows.
"""
