"""Batch jobs that read inputs, run several steps and store their results."""
