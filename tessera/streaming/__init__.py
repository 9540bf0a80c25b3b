"""Structured Streaming jobs: running aggregates and request scoring.

Every job writes through ``foreachBatch`` in an idempotent way (a complete result that
replaces the output, or one folder per micro-batch id that a replay overwrites), so a
restart from the checkpoint neither loses nor repeats rows.
"""
