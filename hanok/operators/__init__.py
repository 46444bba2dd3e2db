"""Operators: cleaning, quality checks, summaries, reports, model and feed bookkeeping."""
