"""Incremental jobs on Structured Streaming: file drops, archives, reports, indicators."""
