"""Batch jobs that read from input paths, compose operators and write their results."""
