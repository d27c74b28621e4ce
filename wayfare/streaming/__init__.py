"""Structured Streaming jobs that keep flight and follow-graph results current.

Sources are folders that receive Parquet (flights) or text (dump lines) files. Every job
checkpoints its progress and state and writes through sinks that are idempotent per
micro-batch, so a stop and restart neither loses nor double-counts input.
"""
