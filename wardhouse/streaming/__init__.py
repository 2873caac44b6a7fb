"""Structured Streaming jobs that update tables as raw files arrive in a landing directory.

Data can arrive a year or more late, so no job uses a watermark and late rows are never dropped.
Every job checkpoints its progress and writes idempotently, so it can be stopped at any point
and restarted without losing or duplicating rows.
"""
