"""Structured Streaming jobs over file streams, with checkpoints and idempotent sinks.

Jobs take a streaming DataFrame (see :mod:`clicktide.streaming.sources`), a
folder for their output tables and a folder for their checkpoints. Each
micro-batch writes its rows under ``<table>/batch_id=N`` with overwrite, so a
batch replayed after a failure replaces its own output and never duplicates
it; together with the checkpoint this gives exactly-once tables.
"""
