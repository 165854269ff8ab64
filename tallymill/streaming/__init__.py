"""Structured Streaming jobs that update their results incrementally as files arrive.

Every job resumes from its checkpoint with exactly-once semantics, and produces the same result
regardless of how its input is split into micro-batches.
"""
