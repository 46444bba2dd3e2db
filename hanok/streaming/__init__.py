"""Structured Streaming jobs: landing pages and messages, keyed upserts and per-snapshot refreshes.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a replayed batch replaces what it wrote before),
so a stop and restart neither loses nor repeats input.
"""
