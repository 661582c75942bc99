"""Batch jobs that write their results to an output folder. Each job overwrites only its own outputs."""
