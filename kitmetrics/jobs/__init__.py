"""Batch jobs that build reports and write them as tables."""
