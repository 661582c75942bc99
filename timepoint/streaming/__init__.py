"""Structured Streaming jobs that incrementally update stored results as files arrive.

Late data is never dropped, so there are no watermarks. Regardless of arrival order, micro-batch boundaries and
restarts, each job converges to the same result as a batch run over the full input.
"""
