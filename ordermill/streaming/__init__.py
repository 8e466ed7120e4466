"""Structured Streaming jobs that incrementally update tables and reports from the order and customer feeds."""
