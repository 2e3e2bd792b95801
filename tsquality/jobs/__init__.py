"""Batch jobs that modify the stored tables."""
